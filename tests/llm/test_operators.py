"""Training-data operators on small rows made up for the tests, against brute force and known results."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skytally.llm import byte_bpe, exact_dedup, html_extract, jobs, knn_join, near_dedup, packing, quality, sharding, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, id string, keep_id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _prose(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(40)) for _ in range(n)]


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exact_groups_keep_the_largest_id(spark):
    texts = ["Same Text", "same text", None, "", "É", "é", "SAME TEXT", "other"]
    got = _rows(exact_dedup.exact_groups(_docs(spark, texts)), "doc_id", "keep_id", "group_size", "kept")
    assert got == [(0, 6, 3, False), (1, 6, 3, False), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (5, 5, 1, True), (6, 6, 3, True), (7, 7, 1, True)]
    assert exact_dedup.exact_groups(_docs(spark, texts).limit(0)).count() == 0


def test_grace_groups_spill_and_agree_with_one_table():
    rng = random.Random(3)
    records = [(str(rng.randrange(300)).encode() * 50, i, 1) for i in range(3000)]
    assert sorted(exact_dedup.grace_groups(records, table_bytes=2000)) == sorted(exact_dedup.grace_groups(records))


def _components(texts, words, percent):
    sets = []
    for text in texts:
        w = [x.lower() for x in WORD.findall(text or "")]
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("small", [24, 2])
def test_near_groups_equal_brute_force(spark, monkeypatch, small):
    """With small buckets of two, the many near copies of one text take the way for large buckets."""
    monkeypatch.setattr(near_dedup, "SMALL", small)
    rng = random.Random(5)
    base = _prose(rng, 90)
    texts = [None, "", "two words", "Two words", "  \t "]
    for k in range(70):
        copy = list(base)
        for _ in range(k % 9):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    texts += [" ".join(_prose(rng, 60)) for _ in range(20)]
    got = near_dedup.near_groups(_docs(spark, texts), words=4)
    assert _rows(got, "doc_id", "n_shingles", "component_id", "kept") == _components(texts, 4, 80)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(8)
    shared = [_prose(rng, n) for n in (12, 25, 9)]
    texts = [None, "", "short one", " ".join(["again"] * 40), " ".join(["again"] * 23)]
    for _ in range(40):
        words = _prose(rng, 15)
        for part in rng.sample(shared, 2):
            words += part[rng.randrange(3) :] + _prose(rng, rng.randrange(6))
        texts.append("  ".join(words[:7]) + "\n" + " ".join(words[7:]))
    seen, expected = {}, []
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for a in range(len(words) - 9):
            if seen.setdefault(tuple(words[a : a + 10]), i) < i:
                gone.update(range(a, a + 10))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept.split()))
    got = substring_dedup.remove_repeats(_docs(spark, texts), window=10, with_text=True, keep=("id",))
    rows = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, r.kept_text.split()) for r in got.collect())
    assert rows == expected and sum(r[2] for r in rows) > 100


@pytest.mark.parametrize("block", [20_000, 4])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    """With small blocks, cells are cut and copied for several groups of queries."""
    monkeypatch.setattr(knn_join, "BLOCK_ROWS", 10 * block)
    monkeypatch.setattr(knn_join, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[50:150] = vectors[50]  # many equal vectors, so ties go by id
    df = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)] + [(300, None)], "vec_id long, vector array<double>")
    expected = []
    for q in range(0, 300, 20):
        others = sorted((i for i in range(300) if i != q), key=lambda i: (-int(vectors[i] @ vectors[q]), i))[:5]
        expected += [(q, k + 1, i, float(vectors[i] @ vectors[q])) for k, i in enumerate(others)]
    assert _rows(knn_join.top_k(df, F.col("vec_id") % 20 == 0), "query_id", "rank", "vec_id", "score") == expected
    assert knn_join.top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_result_columns_replace_those_of_the_same_name(spark):
    df = spark.range(50).select("id", F.lit(7).alias("shard"), F.lit("x").alias("slot"), F.lit(900).cast("long").alias("length"), F.lit("y").alias("offset"))
    placed = sharding.assign_shards(df, "id", [1.0, 1.0])
    assert placed.columns == ["id", "length", "offset", "shard", "slot", "grown_shard"]
    assert {r.shard for r in placed.collect()} == {0, 1}
    packed = packing.pack(df)
    assert packed.columns == ["id", "shard", "slot", "length", "sequence_id", "offset"]
    assert sorted(r.offset for r in packed.collect()) == [0] * 25 + [900] * 25


def test_shards_move_only_into_the_new_one(spark):
    df = spark.range(6000).withColumn("shard_name", F.lit("x"))
    rows = sharding.assign_shards(df, "id", [1.0, 1.0, 2.0], rows_per_bucket=200).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {3}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert 0.45 < len(slots[2]) / 6000 < 0.55


def test_long_rows_and_a_frequent_key_get_gapless_slots(spark):
    """A third of the rows share one key, some have none, and the bound on bytes cuts each shard many times."""
    key = F.when(F.col("n") % 3 == 0, 7).when(F.col("n") % 50 != 1, F.col("n"))
    df = spark.range(900).withColumnRenamed("id", "n").select(key.alias("key"), "n", F.repeat(F.lit("x"), (F.col("n") % 7 * 100).cast("int")).alias("text"))
    rows = sharding.assign_shards(df, "key", [1.0, 1.0], bytes_per_bucket=5000).collect()
    assert sorted(r.n for r in rows) == list(range(900))
    assert len({r.shard for r in rows if r.key == 7}) == 1 and len({r.shard for r in rows if r.key is None}) == 1
    for shard in range(2):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(df.filter("n < 0"), "key", [1.0, 1.0]).count() == 0


def test_documents_reach_their_shards_with_their_texts(spark, sf0001, monkeypatch):
    placed = []
    assign = sharding.assign_shards
    monkeypatch.setattr(sharding, "assign_shards", lambda *args: placed.append(assign(*args)) or placed[-1])
    rows = _rows(jobs.shard_documents(spark, sf0001), "doc_id", "size", "text_crc32", "shard", "slot")
    texts = [(r.doc_id, (r.text or "").encode(), r.shard, r.slot) for r in placed[0].collect()]
    assert rows == sorted((i, len(t) + 8, zlib.crc32(t), shard, slot) for i, t, shard, slot in texts)


def test_packing_is_whole_gapless_and_tight(spark):
    rng = random.Random(4)
    lengths = [rng.randrange(1, 101) for _ in range(3000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").repartition(20)
    rows = packing.pack(items, capacity=100, slack=1, fan_in=4).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(sequences) <= 1.03 * sum(lengths) / 100


def test_packing_matches_many_equal_lengths_across_partitions(spark):
    n = 410_000
    items = spark.range(0, 2 * n, 1, 2).select("id", F.when(F.col("id") < n, 60).otherwise(40).cast("long").alias("length"))
    found = packing.pack(items, capacity=100).groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.sort_array(F.collect_list("offset")).alias("at"))
    assert found.groupBy("fill", "at").count().collect() == [(100, [0, 60], n)]


ODD_TEXTS = ["", " ", "  a  b ", "don't STOP  12 34½ é 　日本語 🎉", "tail \n", "x\ty\n\nz", "ΟΔΟΣ. İ ª²", "a\x01b \x01", "<|endoftext|>", "a b c"]


def _tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_token_pieces_equal_the_tokenizer(spark):
    text = _tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    expected = []
    for i, x in enumerate([*ODD_TEXTS, None]):
        n = len(tokenizer.encode(x or "", add_special_tokens=False).ids) + 1
        expected += [(i, k, 4 * k, min(4, n - 4 * k)) for k in range(-(-n // 4))]
    got = packing.token_pieces(_docs(spark, [*ODD_TEXTS, None]), text, capacity=4)
    assert _rows(got, "doc_id", "piece", "start", "length") == expected


def test_packed_sequences_hold_the_token_ids(spark):
    tokenizer = Tokenizer.from_str(_tokenizer_file("word_bpe_49k.json").decode())
    tokenizer.encode_special_tokens = True
    texts = [*ODD_TEXTS, None, "many words " * 1500]
    expected = {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0] for i, x in enumerate(texts)}
    found, sequences = {}, {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, _docs(spark, texts), "").collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        found.setdefault(r.doc_id, []).extend(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == expected
    assert all(sum(n for _, n in parts) == max(a + n for a, n in parts) <= 2048 for parts in sequences.values())


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark):
    raw = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(raw), special_tokens={})
    for r in byte_bpe.token_digests(_docs(spark, [*ODD_TEXTS, None]), raw, with_ids=True).collect():
        text = [*ODD_TEXTS, None][r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_prefix_encoder_appends_and_edits():
    bpe = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    text = b" internationalization of everything" * 3
    last = bpe.extend([], text)
    assert bpe.extend(last, text + b"more") == bpe.extend([], text + b"more")
    for start, end, new in ((3, 9, b"x"), (0, 0, b"pre"), (20, 20, b"longer words"), (90, len(text), b"")):
        edited, solved = bpe.edit(text, last, start, end, new)
        assert edited == text[:start] + new + text[end:] and solved == bpe.extend([], edited)


def test_main_text_leaves_out_what_is_no_article(spark):
    page = (
        "<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a>Home</a></nav><article><header><h1>Head</h1></header>"
        "<p>First, a &amp; b.<br>More<p><b>Second</b>, too.<ul><li>one<li>two</ul><script>var x = '</p>';</script><div class='comments'>Nice, really.</div>"
        "</article><aside>Ads</aside><form>Mail</form><footer>&copy;</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, "v", None), (3, None, "plain, text")], "page_id long, url string, html string")
    expected = "Head\n\nFirst, a & b. More\n\nSecond, too.\n\none\n\ntwo"
    assert {r.page_id: r.text for r in html_extract.extract(pages).collect()} == {1: expected, 2: "", 3: "plain, text"}


STORY = "<p>First, a long sentence, with commas.</p><p>Second, one more sentence, as long.</p>"


@pytest.mark.parametrize(
    "page",
    [
        "<form id=f>{}</form>",
        "<form><nav><a>Home</a></nav><main>{}</main><div class=comments><article>Well, nice, really, I would say so, too.</article></div></form>",
        "<div class='content-sidebar-wrap'><main>{}</main><aside>Ads, more ads.</aside></div>",
        "<div><button>Menu</div><div>{}</div>",
        "<button>Menu<article>{}</article>",
        "<div><svg><text>Logo</text><div>{}</div></div>",
        "<div class=comments>" + "<p>Well, I think so, too, and so on.</p>" * 9 + "</div><article>{}</article>",
    ],
)
def test_main_text_survives_misleading_wrappers_and_open_tags(page):
    text = html_extract.main_text(f"<html><body>{page.format(STORY)}</body></html>")
    assert text == "First, a long sentence, with commas.\n\nSecond, one more sentence, as long."


@pytest.mark.parametrize(
    "page",
    [
        "<main><h1>Title</h1><p>A lead, with a few words, to begin.</p><article>{}</article></main>",
        "<article><h1>Title</h1><p>A lead, with a few words, to begin.</p><article>{}</article></article>",
        "<main><h1>Title</h1><article><p>A lead, with a few words, to begin.</p>{}</article></main>",
    ],
)
def test_main_text_keeps_what_stands_around_an_inner_article(page):
    text = html_extract.main_text(f"<html><body><p>Site</p>{page.format(STORY)}<p>End</p></body></html>")
    assert text.split("\n\n")[:2] == ["Title", "A lead, with a few words, to begin."] and text.endswith("as long.")


def test_toxicity_finds_made_up_insults(spark):
    rng = random.Random(6)
    texts = [" ".join(_prose(rng, 80) + (["blorf", f"snarg{rng.randrange(99)}"] * 2 if i % 4 == 0 else [])) for i in range(800)]
    rows = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    model = toxicity.fit(rows, rows.filter("doc_id < 600"))
    held = toxicity.score(rows.filter("doc_id >= 600").unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0)], rows.schema)), model).collect()
    assert len(held) == 202
    assert sum(r.predicted == (r.doc_id % 4 == 0 and r.doc_id < 800) for r in held) >= 0.97 * len(held)


def test_quality_learns_without_negative_labels():
    rng = random.Random(7)
    good = [" ".join(_prose(rng, 60)) + "." for _ in range(900)]
    poor = [" ".join(w + "$$$" for w in _prose(rng, 60)) for _ in range(200)]
    model = quality.learn(quality.measure(pa.array(good[:400])), quality.measure(pa.array(good[400:800] + poor[:100])))
    assert abs(model.prior - 0.8) < 0.1
    scores = quality.scores(pa.array(good[800:] + poor[100:]), model)
    assert ((scores >= 0.5) == (np.arange(200) < 100)).mean() >= 0.95


def test_shingle_sets_and_signatures_equal_their_plain_definition():
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", k=n)) for n in (0, 1, 4, 5, 6, 400, 3000)]
    for text, found in zip(texts, near_dedup.shingle_sets(pa.array(texts), 5), strict=True):
        words = text.split()
        assert len(found) == len({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()})
        assert (found[1:] > found[:-1]).all()
        short = [int(x) >> 32 for x in found]
        plain = [min(((x * int(a) + int(b)) % 2**32 for x in short), default=2**32 - 1) for a, b in zip(near_dedup._A, near_dedup._B, strict=True)]
        assert near_dedup.signature(found).tolist() == plain
