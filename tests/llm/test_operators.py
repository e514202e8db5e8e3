"""Every operator against a plain version on small tables.

All texts and pages are made up for the tests. The odd rows among them: null,
empty and white-space texts, repeated rows, equal texts under other ids, a null
id, one very long text, and columns whose names the operators use themselves.
"""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripstar.llm import archives, links, packing, quality, repeated_lines, segmenting, sharding, simhash, sketches, token_files
from tripstar.llm.components import connected_components
from tripstar.llm.storage import new_workspace
from tripstar.llm.tokenizing import text_encoder, tokenizer_path

WORDS = "the quick Brown fox jumps over a lazy dog near río Über the old stone bridge at dawn".split()
MENU = "home | about | contact"


def make_texts():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, rng.integers(3, 60))) + "\n" + MENU + " \nend." for _ in range(40)]
    texts += ["", None, " \n\t ", "one", "a  b\n\n\nc  ", "Σ ▁ \u0301x 漢字 don't..!", texts[0], texts[0], " ".join(rng.choice(WORDS, 30000))]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[1], (None, "no id here")]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    clash = ["id", "part", "length", "number", "copy", "position", "fingerprint", "key", "size", "shard", "n_lines", "n_dropped", "slot", "tie"]
    return df.select("*", *(F.lit("x").alias(c) for c in clash))


@pytest.fixture()
def folder(spark):
    return new_workspace(spark, "test")


def whole_encoder(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_beside_marks_and_line_breaks_are_encoded_as_in_the_whole_text(name):
    whole, ours = whole_encoder(name), text_encoder(tokenizer_path(name))
    # Made up for this test. The small form of İ ends in a combining mark.
    for text in ["İ.", "İ$$$ aİb&&", "\nword$$$", "\n\nword_", "a\n", "don't### 's", "\n'tis%", "<a>\nb</a>"]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == list(whole(text)), text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_same_ids(name):
    whole, ours = whole_encoder(name), text_encoder(tokenizer_path(name))
    odd = ["  a", "a\n \n b. ", "\x1c.a\x1c", "x... y.,", "foo.\r\n\r\nbar", "1234 5.6 7..", "a_b__ c", "a\u00a0\u00a0b", "<|endoftext|>", "é\u0301 ﬁ", "\t \tq"]
    for text in [*odd, *(t for _, t in TEXTS)]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == whole(text), text


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 1001).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_ids(packed, bits, 1001) == ids).all()


def test_token_files_hold_all_documents_in_order(docs, folder):
    files = token_files.write_token_files(docs, folder, "word_bpe_49k.json", 2)
    got = token_files.read_token_digests(files).orderBy("start").collect()
    whole = whole_encoder("word_bpe_49k.json")
    assert [r["doc_id"] for r in got] == sorted((d for d, _ in TEXTS), key=lambda d: -1 if d is None else d)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in got) == Counter((d, crc(whole(t) + [2])) for d, t in TEXTS)
    path = files.orderBy(F.desc("n_ids")).first()["path"]
    one = token_files.TokenFile(path)
    assert one.ids(one.n_ids - 5, one.n_ids).tolist() == one.ids(0, one.n_ids)[-5:].tolist()


def test_packing_places_every_piece_once(docs, folder):
    packed = packing.pack_pieces(packing.cut_texts(docs, "byte_bpe_50k.json", 2, 256, keep_ids=True), 256, folder).collect()
    sequences, owners = defaultdict(list), defaultdict(list)
    for r in packed:
        assert crc(np.frombuffer(r["ids"], "<u4")) == r["ids_crc32"] and 0 < r["length"] <= 256
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        owners[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(r["length"] for r in packed) / 256 + 2
    whole = whole_encoder("byte_bpe_50k.json")
    assert sum((ids for _, ids in sorted(owners[48])), []) == whole(TEXTS[48][1]) + [2]


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_length_exactly(seed):
    rng = np.random.default_rng(seed)
    histogram = Counter(rng.integers(1, 101, 3000).tolist())
    plan = packing.plan_sequences(histogram, 100)
    used = Counter()
    for config, times in plan:
        assert sum(config) <= 100
        for length in config:
            used[length] += times
    # No two pieces longer than half a sequence go together.
    least = max(sum(k * n for k, n in histogram.items()) / 100, sum(n for k, n in histogram.items() if k > 50))
    assert used == histogram and sum(times for _, times in plan) <= 1.01 * least + 2


def test_small_tables_are_planned_by_the_program_too():
    # Best fit alone takes 17 sequences.
    histogram = {3: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 4, 12: 1, 13: 2, 16: 2, 17: 1, 18: 1, 20: 2, 21: 1, 25: 1, 27: 3, 28: 1, 29: 1, 30: 2}
    plan = packing.plan_sequences(histogram, 30)
    assert sum((Counter(config * times) for config, times in plan), Counter()) == histogram
    assert sum(times for _, times in plan) == 16


def test_urls_follow_rules_then_neighbours(spark, folder):
    link = lambda host: f'<a href="https://{host}/x">'
    pages = [
        (1, "https://good.org/a", link("friend.net")), (2, "http://friend.net/", None), (3, "http://FARM.net/q?://", link("spam.com")),
        (4, "https://spam.com/de/1", ""), (5, "https://lone.net", None), (6, None, None), (7, "no scheme", ""), (8, "x://spam.com/fr/?a#b", ""), (4, "https://spam.com/de/1", ""),
    ]
    rules = [links.Rule("allow", "org", "/"), links.Rule("block", "com", "/de/"), links.Rule("allow", "com", "/fr/new")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in links.judge_urls(df, rules, folder).collect()}
    assert got[1] == ("good.org", "/a", "org/", "allow") and got[2][2:] == (None, "allow")
    assert got[3] == ("farm.net", "/q", None, "block") and got[4][2:] == ("com/de/", "block")
    assert got[5] == ("lone.net", "", None, "allow") and got[6] == got[7] == ("", "", None, "allow")
    assert got[8][:3] == ("spam.com", "/fr/", None)


def test_distrust_reaches_all_hosts_that_it_should(spark, folder):
    # Host k links to host k - 1 only, and host 0 is blocked.
    pages = [(k, f"http://h{k}.net/", f'<a href="http://h{k - 1}.net/">' if k else "") for k in range(19)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in links.judge_urls(df, [links.Rule("block", "h0.net", "/")], folder).collect()}
    for k, row in got.items():
        assert row["distrust"] == pytest.approx(0.15 * 0.85**k, abs=links.SETTLED)
        assert row["verdict"] == ("block" if k <= 16 else "allow")


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("partitions", ["2", "60"])  # with 60, common lines fill several partitions
def test_repeated_lines_are_dropped_everywhere(spark, docs, folder, keep_first, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        bitmaps = repeated_lines.repeated_lines(docs, folder, min_documents=3, keep_first=keep_first)
        got = Counter((r["doc_id"], r["text"]) for r in repeated_lines.drop_lines(docs, bitmaps).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    owners = defaultdict(set)
    for doc in sorted(set(TEXTS), key=lambda r: -1 if r[0] is None else r[0]):
        for line in (doc[1] or "").split("\n"):
            owners[key(line)].add(doc)
    first = {}
    def kept(doc, text):
        out = []
        for at, line in enumerate((text or "").split("\n")):
            common = key(line) and len(owners[key(line)]) >= 3
            if not common or (keep_first and first.setdefault(key(line), (doc, at)) == (doc, at)):
                out.append(line)
        return "\n".join(out) if text is not None else None
    want = Counter((d, kept(d, t)) for d, t in sorted(TEXTS, key=lambda r: -1 if r[0] is None else r[0]))
    assert got == want


def test_shards_are_contiguous_and_even(docs, folder):
    rows = docs.where("doc_id < 48").withColumn("bytes", F.octet_length(F.coalesce("text", F.lit(""))))
    got = sharding.balanced_shards(rows, ["doc_id"], F.col("bytes") + 8, 4, folder).orderBy("doc_id", "slot").collect()
    shards = [r["shard"] for r in got]
    assert shards == sorted(shards) and len(got) == 49
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)


def test_masks_cover_all_pairs_within_the_radius():
    masks = simhash.covering_masks((1 << 64) - 1, 3)
    bits = [sum((m >> b & 1) << k for k, m in enumerate(masks)) for b in range(64)]
    assert all(bits[a] | bits[b] | bits[c] != 2**15 - 1 for a in range(64) for b in range(a) for c in range(b))


@pytest.mark.parametrize("largest", [2048, 8])  # with 8, groups are split again
def test_near_fingerprints_are_linked(spark, folder, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_GROUP", largest)
    rng = np.random.default_rng(3)
    values = [int(x) for x in rng.integers(0, 2**62, 60)]
    values += [values[0] ^ sum(1 << int(b) for b in rng.integers(0, 62, 3)) for _ in range(40)]
    values = sorted(set(values))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.near_links(df, 3, folder), folder).collect()}
    group = {v: v for v in values}
    for v in values:  # merge by hand, pair by pair
        for w in values:
            if (v ^ w).bit_count() <= 3 and group[v] != group[w]:
                group = {k: min(group[v], group[w]) if g in (group[v], group[w]) else g for k, g in group.items()}
    assert {v: roots.get(v, v) for v in values} == group


def test_near_duplicates_of_odd_texts(docs, folder):
    got = simhash.near_duplicates(docs, folder).collect()
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == len(TEXTS) and groups[46] == groups[47] == groups[0] == 0
    assert groups[40] == groups[41] == groups[42] == 40  # no words


def test_one_document_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(50)) for k in "abcd")
    rows = [(3, a), (1, a), (1, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, d), (7, b + " " + d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter([(1, a), (None, b), (None, c), (7, d), (7, b + " " + d)])


def test_components_of_a_long_chain(spark, folder):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(chain, folder).collect()} == {0}


def test_segmentations_vary_and_decode(docs, spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    new_workspace(spark, "test")
    name = "piece_bpe_32k.model"
    model = segmenting.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [text for _, text in TEXTS[:40]] + ["x" * 300, "é漢" * 50, " two  spaces ", "tab\t\n\n end"]
    assert [np.frombuffer(ids, "i4").tolist() for ids in model.encode(texts)] == [plain.encode(text or "") for text in texts]
    together = model.encode(texts, 0.3)
    monkeypatch.setattr(segmenting, "_SHORT", 0)  # merges every word by itself
    monkeypatch.setattr(segmenting, "_PORTION", 10)
    assert model.encode(texts, 0.3) == together
    monkeypatch.undo()
    runs = [segmenting.segment(docs, name, 0.2, seed).withColumn("back", segmenting.decoded(F.col("ids"), name)).orderBy("doc_id").collect() for seed in (1, 1, 2)]
    assert all(r["back"] == r["text"] for run in runs for r in run)
    ids = [[r["ids"] for r in run if r["doc_id"] is not None and r["doc_id"] != 1] for run in runs]
    assert ids[0] == ids[1] != ids[2]


def test_sketches_estimate_likeness(spark):
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    df = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, ab string")
    s = df.select(*(sketches.sketch(F.col(c)).alias(c) for c in df.columns))
    got = s.select(sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")), sketches.distinct_shingles(F.col("a"))).first()
    assert abs(got[0] - 1 / 3) < 0.15 and abs(got[1] - 0.5) < 0.2 and abs(got[2] / 1996 - 1) < 0.3
    parts = s.select(F.lit(1).alias("k"), F.explode(F.array("a", "b")).alias("sketch"))
    assert sketches.merge_sketches(parts, ["k"]).first()["sketch"] == s.select(sketches.merged(F.col("a"), F.col("b"))).first()[0]
    odd = spark.createDataFrame([(None, ""), ("  x\ty ", "x y"), ("x", "")], "a string, b string")
    like = odd.select(sketches.resemblance(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))))
    assert [r[0] for r in like.collect()] == [1.0, 1.0, 0.0]


def test_quality_measures_and_cutoffs(spark):
    text = "a b c d e f g h a b c d e f g h X# X#\nline\nline\n \n"
    assert quality.measure(text) == (20, 28, 2, 1, 16, 2, 2, 26, 3) and not any(quality.measure(None))
    assert quality.binomial_tail(2, 10, 0.5) == pytest.approx(56 / 1024) and quality.binomial_tail(10, 10, 0.1) == 1
    good = " ".join(f"w{i}" for i in range(40))
    rows = [("en", good, True)] * 3000 + [("en", good.replace(" ", "# "), False)] * 50 + [("de", good, True)] * 20 + [(None, None, True)]
    df = spark.createDataFrame(rows, "stratum string, text string, good boolean")
    new_workspace(spark, "test")
    measured = spark.createDataFrame(rows, df.schema).withColumn("features", quality.measured(F.col("text")))
    cutoffs = quality.fit_cutoffs(measured)
    assert {c.stratum for c in cutoffs} == {"en"}  # too few to show anything for "de"
    out = measured.groupBy("stratum", "good").agg(F.avg(quality.rejected(F.col("features"), F.col("stratum"), cutoffs).cast("int")).alias("r"))
    assert {(r["stratum"], r["good"]): r["r"] for r in out.collect()} == {("en", True): 0, ("en", False): 1, ("de", True): 0, (None, True): 1}


def test_few_labelled_documents_still_give_cutoffs(spark):
    # Made-up texts: words alone are good, words with a # each are junk.
    good = " ".join(f"w{i}" for i in range(40))
    junk = good.replace(" ", "# ")
    rows = [("en", good, True)] * 217 + [(lang, good, True) for lang in ("de", "fr", None)] * 30
    rows += [(lang, junk, False) for lang in ("en", "de", "fr", None)] + [("it", junk, None), ("it", good, None)]
    df = spark.createDataFrame(rows, "stratum string, text string, good boolean")
    new_workspace(spark, "test")
    measured = df.withColumn("features", quality.measured(F.col("text")))
    cutoffs = quality.fit_cutoffs(measured, pool=True)
    assert {(c.stratum, c.besides) for c in cutoffs} == {("en", None), (None, ("en",))}
    out = measured.select("text", quality.rejected(F.col("features"), F.col("stratum"), cutoffs).alias("r")).distinct().collect()
    assert {(r["text"], r["r"]) for r in out} == {(good, False), (junk, True)}


def test_a_rule_that_good_texts_break_does_not_stop_the_others(spark):
    # Made-up texts: good ones are in capitals, junk has a # after each word.
    good = " ".join(f"W{i}" for i in range(40))
    rows = [("ja", good, True)] * 300 + [("ja", good.lower().replace(" ", "# "), False)] * 5
    df = spark.createDataFrame(rows, "stratum string, text string, good boolean")
    new_workspace(spark, "test")
    cutoffs = quality.fit_cutoffs(df.withColumn("features", quality.measured(F.col("text"))), pool=True)
    assert {c.rule for c in cutoffs if c.stratum == "ja"} == {"symbols"}


def test_archives_store_equal_pages_once(spark, folder):
    big = "é" * 600
    pages = [(1, "http://a/\r\nX: 1", big), (5, None, big), (3, "u", big), (2, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u", "\r\n\r\n" * 400), (5, None, big), (None, "u", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    index = archives.write_archives(df, folder)
    got = Counter((r["page"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in archives.read_archives(index).collect())
    assert got == Counter({
        ("1", "revisit", "5", 1200): 1, ("5", "response", None, 1200): 2, ("3", "revisit", "5", 1200): 1, ("2", "response", None, 5): 1,
        ("4", "response", None, 5): 1, ("6", "response", None, 0): 1, ("7", "response", None, 1600): 1, (None, "revisit", "5", 1200): 1,
    })
    place = index.where("page = '7'").first()
    headers, block = archives.Bundle(place["path"]).record(place["frame"], place["offset"])
    assert headers["WARC-Record-ID"] == "<urn:page:7>" and block.endswith(b"\r\n\r\n" * 400)


def test_empty_tables_give_empty_results(spark, docs, folder):
    none = docs.limit(0)
    assert token_files.read_token_digests(token_files.write_token_files(none, folder + "/1", "word_bpe_49k.json")).count() == 0
    assert packing.pack_pieces(packing.cut_texts(none, "byte_bpe_50k.json", 2, 64), 64, folder + "/2").count() == 0
    assert repeated_lines.repeated_lines(none, folder + "/3").count() == 0
    assert sharding.balanced_shards(none.select("doc_id"), ["doc_id"], F.lit(1), 3, folder + "/4").count() == 0
    assert simhash.near_duplicates(none, folder + "/5").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert links.judge_urls(pages, [], folder + "/6").count() == 0
    assert archives.read_archives(archives.write_archives(pages, folder + "/7")).count() == 0
    assert quality.fit_cutoffs(none.select(quality.measured("text").alias("features"), F.lit("en").alias("stratum"), F.lit(True).alias("good"))) == []
