"""Round trips through the file sources and sinks."""

from pyspark.sql import functions as F

from flowmill.sources.connectors import preview, read_libsvm, save_table, write_libsvm, write_text_lines
from flowmill.sources.files import from_rows, read_headerless_csv, read_text_lines, text_stream
from flowmill.streaming.core import run_available


def test_text_lines_round_trip(spark, tmp_path):
    df = from_rows(spark, [("a b",), ("",), ("ß é",)], "line string", partitions=2)
    write_text_lines(df, F.col("line"), f"{tmp_path}/t")
    assert sorted(r.value for r in read_text_lines(spark, f"{tmp_path}/t").collect()) == ["", "a b", "ß é"]


def test_headerless_csv_names_fields_by_position(spark, tmp_path):
    # Made-up people rows for the test.
    (tmp_path / "p.csv").write_text("Ana,29\nBo, 4\nCy\n")
    df = read_headerless_csv(spark, str(tmp_path / "p.csv"), ["name", "age"])
    assert [tuple(r) for r in df.collect()] == [("Ana", "29"), ("Bo", " 4"), ("Cy", None)]


def test_libsvm_round_trip_keeps_values(spark, tmp_path):
    df = from_rows(spark, [(1.0, [0.5, 0.0, 2.0]), (0.0, [0.0, 1.5, 0.0])], "label double, features array<double>")
    write_libsvm(df, f"{tmp_path}/l")
    back = read_libsvm(spark, f"{tmp_path}/l", num_features=3).collect()
    assert sorted((r.label, tuple(r.features.toArray())) for r in back) == [(0.0, (0.0, 1.5, 0.0)),
                                                                           (1.0, (0.5, 0.0, 2.0))]


def test_catalog_table_appends_and_partitions(spark, tmp_path):
    df = from_rows(spark, [(1, "d1"), (2, "d2")], "id long, day string")
    save_table(df, "flowmill_test_parts", partition_by=["day"], location=f"{tmp_path}/tbl")
    save_table(df, "flowmill_test_parts", partition_by=["day"], location=f"{tmp_path}/tbl")
    back = spark.table("flowmill_test_parts")
    assert back.count() == 4 and sorted(p.name for p in (tmp_path / "tbl").iterdir() if p.name.startswith("day="))\
        == ["day=d1", "day=d2"]
    assert len(preview(back, 2)) == 2
    spark.sql("DROP TABLE flowmill_test_parts")


def test_text_stream_reads_every_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("x\ny\n")
    (tmp_path / "in" / "b.txt").write_text("z\n")
    q = (text_stream(spark, str(tmp_path / "in"), 1).writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start(str(tmp_path / "out")))
    run_available(q)
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["x", "y", "z"]


def test_keyed_sequence_cycles_keys_and_resumes_as_a_stream(spark, tmp_path):
    from flowmill.sources.files import keyed_sequence, keyed_sequence_stream
    rows = keyed_sequence(spark, 25, 10).collect()
    assert [r.key for r in rows[:12]] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1, 2] and all(r.value == 1 for r in rows)
    for _ in range(2):
        q = (keyed_sequence_stream(spark, 7, 10).writeStream.format("parquet")
             .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start(str(tmp_path / "o")))
        run_available(q)
    ids = sorted(r.id for r in spark.read.parquet(str(tmp_path / "o")).collect())
    assert ids == list(range(len(ids))) and len(ids) >= 7


def test_catalog_table_in_orc_partitioned_by_day(spark, tmp_path):
    df = from_rows(spark, [(1, "d1"), (2, "d2"), (3, "d2")], "id long, day string")
    save_table(df, "flowmill_test_orc", partition_by=["day"], location=f"{tmp_path}/orc", fmt="orc")
    back = spark.table("flowmill_test_orc")
    assert back.where("day = 'd2'").count() == 2
    assert any(p.suffix == ".orc" or ".orc" in p.name for p in (tmp_path / "orc" / "day=d2").iterdir())
    spark.sql("DROP TABLE flowmill_test_orc")
