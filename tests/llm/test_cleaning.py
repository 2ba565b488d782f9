"""Quality rules, benchmark items, personal data, archives and mixing on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pyarrow.fs

import corpus_pipeline
from flowmill.llm.archives import read_archives, write_archives
from flowmill.llm.benchmarks import benchmark_matches, drop_contaminated, edit_distance, plain
from flowmill.llm.mixing import mix_sources
from flowmill.llm.personal import find_personal_data, mask_personal_data, pattern_spans, train_tagger
from flowmill.llm.quality import COUNTS, keep_good_documents, quality_verdicts, with_counts
from flowmill.session import read_table, run_dir
from tests.llm.small import ODD_TEXTS


def test_counts_equal_plain_counts(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text").unionByName(
        spark.createDataFrame(ODD_TEXTS + [(20, "a b c\n\na b c\n \nx & y")], "doc_id bigint, text string"))
    for r in with_counts(docs, "counts").collect():
        text, c = r["text"] or "", r["counts"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {k for own in places.values() if len(own) > 1 for i in own for k in range(i, i + 3)}
        assert [c[name] for name in COUNTS[:5]] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                                    len(lines) - len(set(lines)), len(repeated)]


def test_rejected_texts_are_the_labelled_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = quality_verdicts(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("not base_failed").collect()
    good, bad = [r for r in rows if r["quality"]], [r for r in rows if not r["quality"]]
    assert sum(r["kept"] for r in good) >= 0.98 * len(good) and sum(r["kept"] for r in bad) <= 0.3 * len(bad)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in ODD_TEXTS], "doc_id bigint, text string, lang string, counts int").selectExpr(
        "*", "cast(null as string) source")
    assert keep_good_documents(docs).columns == docs.columns and keep_good_documents(docs).count() == 0
    assert keep_good_documents(docs.where("false")).count() == 0


def _distance(item, region):
    row = [0] * (len(region) + 1)
    for i, x in enumerate(item):
        new = [i + 1]
        for j, y in enumerate(region):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_banded_distance():
    rng = random.Random(1)
    for _ in range(200):
        item = bytes(rng.choices(b"abcd", k=40))
        text = bytearray(item)
        for _ in range(rng.randint(0, 5)):
            place = rng.randrange(len(text))
            text[place:place + rng.randint(0, 1)] = bytes(rng.choices(b"abcd", k=rng.randint(0, 1)))
        region = bytes(rng.choices(b"abcd", k=rng.randint(0, 4))) + bytes(text) + b"abca"
        assert edit_distance(item, region, 4) == min(5, _distance(item, region))


def test_benchmark_items_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    texts = {r["item_id"]: plain(r["text"]) for r in items.collect()}
    whole = {(r["doc_id"], i) for r in docs.collect() for i, t in texts.items() if t in plain(r["text"])}
    assert whole == {(r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, items, slice_bytes=2000).collect()}
    item = items.orderBy("item_id").first()
    edited = item["text"].upper().replace(" ", " !! ", 9).replace("T", "", 2)
    rows = spark.createDataFrame([(1, f"before {edited} after"), (2, item["text"][:80]), *ODD_TEXTS], "doc_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_matches(rows, items).collect()] == [(1, item["item_id"])]
    assert drop_contaminated(rows, items).count() == rows.count() - 1
    assert benchmark_matches(rows, items.where("false")).count() == 0


def test_short_edited_and_repetitive_items(spark):
    # Made-up questions.
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "Who wrote “The Lost Harbour” in 1911, and why?"), (3, "0" * 100), (4, "?!"), (5, None),
                                   (6, "Name the largest lake")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "so: what is 2 + 2 then"), (2, "somewhat is 2 20"), (3, 'who wrote "the lost harbour" in 1911 and why'),
                                  (4, "0" * 1_000_000), (5, "0" * 99), (6, "name the\nlargest lake - name the largest lake"),
                                  (7, "who wrote the last harbour in 1911 and why"), (8, "name the larger lake"), (9, None)],
                                 "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_matches(docs, items).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (4, 3, 0), (6, 6, 0), (7, 2, 1)}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [2, 5, 8, 9]


def test_long_text_of_one_line(spark):
    line = "The ferry leaves the northern pier at seven and returns before the evening tide. "
    items = spark.createDataFrame([(1, line + "Passengers who miss it have to wait for a day or more.")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, line * 12_000), (2, line * 12_000 + "Passengers who miss it have to wait for a day or more.")],
                                 "doc_id bigint, text string")
    assert [r["doc_id"] for r in benchmark_matches(docs, items).collect()] == [2]


def _plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, (pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m)]


def test_pattern_spans_equal_plain_matches():
    rng = random.Random(3)
    for _ in range(30_000):
        text = "".join(rng.choices("a1@.-+ (2%é0", k=rng.randint(0, 30)))
        assert pattern_spans(text) == _plain_spans(text)


def test_tagger_adds_and_masks(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    tagger = train_tagger(docs)
    # Made-up addresses and numbers; the card number fails its check sum.
    texts = [(1, "write to é jo.li@mail3.example.com today"), (2, "the number 4785380592391138 of it"), (3, "version 2.0 of 1999")]
    rows = spark.createDataFrame(texts + ODD_TEXTS, "doc_id bigint, text string")
    found = {(r["doc_id"], r["n_email"]): r["spans"] for r in find_personal_data(rows, tagger).collect()}
    assert found[1, 1] == "email:11:34" and found[3, 0] == ""
    masked = [r["text"] for r in mask_personal_data(rows, tagger).collect()]
    assert "write to é [email] today" in masked and [t for _, t in ODD_TEXTS] == masked[3:]
    assert train_tagger(rows.where("false")) is None


def test_archives_round_trip(spark):
    long, other = "<p>same</p>" * 20, "é<b>\r\n\r\n</b>" * 30
    pages = [(5, "http://a.example/ x", long), (3, "http://b.example", long), (9, None, long), (4, "u", "short"), (6, "u", "short"),
             (7, "u", None), (8, "u", ""), (3, "http://b.example", long), (None, "u", long), (None, "u", other), (2, "u\r\nv", other)]
    folder = run_dir(spark, "archives")
    manifest = write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder, 500, 300)
    found = read_archives(manifest, folder).collect()
    assert sorted(str((r["page_id"], r["payload_digest"], r["payload_bytes"])) for r in found) == sorted(
        str((i, hashlib.sha256((h or "").encode()).hexdigest(), len((h or "").encode()))) for i, _, h in pages)
    first = {hashlib.sha256(long.encode()).hexdigest(): 3, hashlib.sha256(other.encode()).hexdigest(): 2}
    stored = [(r["page_id"], r["payload"].decode()) for r in found if r["record_type"] == "response"]
    assert sorted(stored, key=str) == sorted([(3, long), (2, other), (4, "short"), (6, "short"), (7, ""), (8, "")], key=str)
    assert all(r["refers_to"] == first[r["payload_digest"]] for r in found if r["record_type"] == "revisit")
    again = run_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages[::-1], "page_id bigint, url string, html string"), again, 500, 300)
    assert _files(folder) == _files(again)


def _files(folder):
    store, inner = pyarrow.fs.FileSystem.from_uri(folder)
    return {i.base_name: store.open_input_stream(i.path, compression=None).read()
            for i in store.get_file_info(pyarrow.fs.FileSelector(inner)) if i.base_name.endswith(".warc.gz")}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), source) for source, n in (("a", 50), ("b", 700), ("c", 900), (None, 300)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_sources(docs).select("source", "mix.*").collect()
    assert len(found) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in found)
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in ("a", "b", "c", None)}
    total = sum(sizes.values())
    rest = total - 3 * sizes["a"]
    targets = {"a": 3 * sizes["a"], "b": rest * 2 / 8, "c": rest * 1 / 8, None: rest * 5 / 8}
    if targets[None] > 3 * sizes[None]:
        left = rest - 3 * sizes[None]
        targets |= {None: 3 * sizes[None], "b": left * 2 / 3, "c": left / 3}
    for r in found:
        assert abs(r["target"] - targets[r["source"]]) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 7
    again = mix_sources(docs.repartition(5)).select("source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs.where("false")).count() == 0


def test_mix_of_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "one two three", "a", i, "x", 1.0) for i in range(1000)] + [(i, "w " * 9, "b", i, None, None) for i in range(2, 1002)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, plan int, mix string, `limit.of` double")
    found = mix_sources(docs)
    assert found.columns == [*docs.columns, "mix_"]
    sums = {r["source"]: r for r in found.groupBy("source").agg({"mix_.taken": "sum", "mix_.target": "max"}).toDF(
        "source", "taken", "target").collect()}
    assert len(sums) == 2 and all(abs(r["taken"] - r["target"]) <= 60 for r in sums.values())


def test_pipeline_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < docs.count() and result.columns[:len(docs.columns)] == docs.columns
