"""Corpus operators against brute force, exact round trips and held-out accuracy on small made-up tables."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm import bpe, chat, components, line_dedup, mixing, neighbours, order_minhash, quality, simhash, toxicity, url_filter
from marketlens.llm.hilbert import hilbert_keys

DOCUMENTS = "doc_id long, text string, source string, score string"
WORDS = "the river of old stone ran under a bridge near our house and carried leaves far to the grey sea by night".split()


def sentence(rng, n=12):
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows."""
    rng = random.Random(3)
    rows = [(i, sentence(rng), f"s{i % 7}", "x") for i in range(20)]
    rows += [(None, "no id", "s1", None), (30, None, None, None), (31, "", "s2", "y"), (32, " \n ", "s3", "y")]
    rows += [(33, "long " * 30_000, "s4", "z"), (34, "x" * 50_000, "s4", "z"), (1, rows[1][1], "s1", "x"), (1, rows[1][1], "s1", "x")]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def encoders():
    ranks = bpe.parse_ranks(bpe.read_ranks(bpe.vocabulary_file()))
    return bpe.Encoder(ranks), tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab e's'll \t\n\r\x1c\x85\xa0　éß中1२_!?🙂"), max_size=40))
def test_token_ids_equal_the_library_s(encoders, text):
    assert encoders[0].encode(text) == encoders[1].encode_ordinary(text)


def test_long_pieces_merge_like_short_ones(encoders):
    for text in ("a" * 3000, "unbelievably" * 50, "=-" * 400):
        assert encoders[0].encode(text) == encoders[1].encode_ordinary(text)


def test_decoding_returns_the_text(spark, odd_documents):
    path = bpe.vocabulary_file()
    ids = odd_documents.select("text", bpe.encode_column(spark, "text", path).alias("ids"))
    rows = ids.select("text", bpe.decode_column(spark, "ids", path).alias("back")).collect()
    assert len(rows) == odd_documents.count()
    assert all((row.text or "").encode() == bytes(row.back) for row in rows)


def slow_fingerprint(text):
    """SimHash by its definition, one bit at a time."""
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd_documents):
    for row in odd_documents.where("length(text) < 1000 OR text IS NULL").collect():
        assert simhash.fingerprint(row.text) == slow_fingerprint(row.text)
    assert simhash.fingerprint("Éa B") == slow_fingerprint("Éa B") != simhash.fingerprint("éa B")


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_multi_index_search_finds_every_near_pair(spark, distance):
    rng = random.Random(distance)
    values = {0, 1, -1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value - (1 << 63))
            value ^= 1 << rng.randrange(64)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {frozenset(r) for r in simhash.fingerprint_links(frame, distance).collect()}
    near = {frozenset(p) for p in combinations(values, 2) if ((p[0] ^ p[1]) & (2**64 - 1)).bit_count() <= distance}
    assert found == near


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 200), (5, 5), (None, 3), (300, 200)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {200: 100, 300: 100}


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert ids.count(1) == 3 and None in ids
    assert {30, 31, 32} & set(ids) == {30}
    assert simhash.drop_near_duplicates(odd_documents.limit(0)).count() == 0


def test_only_widespread_lines_are_cut(spark):
    shared, rare = "Sign up for our letter", "Seen on few sites"
    rows = [(i, f"own {i}\n{shared}  \n\n{rare if i < 3 else i}", f"s{i}", "x") for i in range(8)]
    rows += [(8, shared, None, "x"), (9, None, "s1", "x"), (None, shared, "s2", "x")]
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("cut_lines", F.lit(1))
    cleaned = line_dedup.drop_widespread_lines(documents, min_sites=6)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == documents.columns and len(found) == len(rows)
    assert found == {0: rows[0][1]} | {i: f"own {i}\n\n{rare if i < 3 else i}" for i in range(1, 8)} | {8: "", 9: None, None: shared}
    assert line_dedup.drop_widespread_lines(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("more", "copies"), [("", 3), (" of those that are long enough to count wherever they stand", 1)])
def test_lines_at_the_limit_are_counted_exactly(spark, more, copies):
    rows = [(n * 1000 + i + copy * 200_000, f"line {n}{more}", f"s{i}", "x") for n in range(90, 110) for i in range(n) for copy in range(copies)]
    lines = line_dedup.line_table(spark.createDataFrame(rows, DOCUMENTS))
    assert line_dedup.widespread_lines(lines, 100).count() == 10


def test_short_sentences_stay_however_many_documents_sites_have(spark):
    chance, notice, long = "Was.", "All rights reserved.", "This long line is on one document of each site only."
    extra = {0: f"\n{chance}", 1: f"\n{notice}", 2: f"\n{notice}", 3: f"\n{long}"}
    rows = [(i * 8 + site, f"own {i} {site}{extra.get(i, '')}", f"s{site}", "x") for i in range(300) for site in range(8)]
    found = {r.doc_id: r.text for r in line_dedup.drop_widespread_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    firsts = {8, 24}
    assert found == {i: text if i < 8 or i in firsts else text.split("\n")[0] for i, text, *_ in rows}


def test_short_sentences_stay_on_small_sites(spark):
    rows = [(i, f"own text {i}" + ("\nAnd so." if i % 10 == 0 else ""), f"s{i // 10}", "x") for i in range(2000)]
    found = line_dedup.drop_widespread_lines(spark.createDataFrame(rows, DOCUMENTS))
    assert {r.doc_id: r.text for r in found.collect()} == {i: text for i, text, *_ in rows}


def test_near_copies_leave_no_fragments(spark):
    rng = random.Random(8)
    lines = [sentence(rng) for _ in range(9)]
    rows = [(i, "\n".join([*lines, f"changed {i}"]), f"s{i}", "x") for i in range(12)]
    found = line_dedup.drop_widespread_lines(spark.createDataFrame(rows, DOCUMENTS))
    assert {r.doc_id: r.text for r in found.collect()} == {i: text for i, text, *_ in rows}


def test_mixture_keeps_every_document_and_meets_the_limit(spark):
    rows = [(i, "w " * (1 + i % 5), "big" if i % 3 else f"small{i % 4}", "x") for i in range(3000)] + [(None, None, None, None), (9000, "", "empty", "x")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    drawn = mixing.mix_sources(documents, max_repeats=2.5).select("document.*", "block", "place")
    counts = {r.source: r for r in drawn.withColumn("n", mixing.token_count()).groupBy("source").agg(F.sum("n").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    own = {r.source: r for r in documents.withColumn("n", mixing.token_count()).groupBy("source").agg(F.sum("n").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    repeats = {s: counts[s].n / own[s].n for s in own if own[s].n}
    assert all(counts[s].ids == own[s].ids for s in own)
    assert repeats["big"] == 1 and max(repeats.values()) == pytest.approx(2.5, abs=0.05)
    assert drawn.groupBy("doc_id", "block").count().where("count > 1").count() == 0
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mixture_meets_a_target_entropy(spark):
    totals = spark.createDataFrame([(1, 9000), (2, 700), (3, 300)], "mix_key int, tokens long")
    rows = mixing.mixture_repeats(totals, target_entropy=0.9).collect()
    weights = np.array([r.tokens * r.repeats for r in rows])
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-4)


RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de/x", "block"), ("org", "", "block"), (None, "/", "block")]


def slow_verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("blocks", [1, 16_384])
def test_url_rules_match_a_plain_search(spark, blocks):
    hosts = ["a.net", "NET", "x.example.net", "example.net", "anet", "example.com", "b.org", "org.", ""]
    paths = ["", "/", "/en/", "/en", "/de/x1?q=/en/", "/de/y", "#/", "/en//a", "/" * 5000]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "a://b.org://c.net/"]
    pages = spark.createDataFrame([(u, "mine") for u in urls * 2], "url string, rule string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), blocks=blocks).collect()
    assert len(rows) == len(urls) * 2
    assert all((r.host, r.path, r.rule, r.verdict) == slow_verdict(r.url) for r in rows)


# Made-up chat turns, some of which imitate the template's own marks.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "### user: <x></turn>\n\\"), (2, 5, "assistant", None), (2, None, None, "first"), (3, 0, "as:sis", "")]


def test_conversations_read_back_whole(spark):
    long = [(4, i, ("user", "assistant")[i % 2], f"turn {i} </turn>\n") for i in range(50)]
    rows = chat.format_conversations(spark.createDataFrame(TURNS + long, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "block").collect()
    read = [(r.conv_id, *turn) for r in rows for turn in chat.read_turns(r.formatted)]
    expected = sorted(TURNS + long, key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert read == [(c, role or "", text or "") for c, _, role, text in expected]
    learned = [chat.unescape(r.formatted[s.text_start : s.text_end]) for r in rows for s in r.spans if s.loss]
    assert learned == [text or "" for _, _, role, text in expected if role == "assistant"]
    assert not any(r.rewritten for r in rows)


def test_blocks_stay_small_whatever_the_turn_numbers(spark):
    # Made-up turns without numbers, with one number for all, and repeated ones.
    rows = [(None, None, "user", f"{i:02}") for i in range(40)] + [(1, 7, "user", f"{i:02}") for i in range(40)] + [(2, None, None, None)] * 40
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "block").collect()
    assert [(r.conv_id, r.block, len(r.spans)) for r in found] == [(c, b, n) for c in (None, 1, 2) for b, n in enumerate((16, 16, 8))]
    assert [(r.conv_id, *turn) for r in found for turn in chat.read_turns(r.formatted)] == [(c, role or "", text or "") for c, _, role, text in rows]


def test_templates_that_rewrite_history_are_reported():
    last_only = lambda turns: "".join(f"[{role}]{text if i == len(turns) - 1 else ''}\n" for i, (role, text) in enumerate(turns))
    assert chat.render([("user", "a"), ("assistant", "b")], last_only, [])[2]
    assert not chat.render([("user", "a"), ("assistant", "b")], chat.marked_turns, [])[2]


def test_templates_see_the_real_earlier_turns(spark):
    def last_thought(turns):
        """Demands alternating roles and shows thoughts only in the last answer."""
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate")
        last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=None)
        return "<s>" + "".join(f"[{role}]{text if i == last else text.split('~')[-1]}\n" for i, (role, text) in enumerate(turns))

    # Made-up chats; only the second has a thought, which a later answer hides.
    chats = {c: [(("user", "assistant")[i % 2], f"{'thought~' if (c, i) == (2, 15) else ''}turn {i}") for i in range(20)] for c in (1, 2)}
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), last_thought).orderBy("conv_id", "block").collect()
    assert {c: "".join(r.formatted for r in found if r.conv_id == c) for c in chats} == {c: last_thought(turns) for c, turns in chats.items()}
    assert {c: any(r.rewritten for r in found if r.conv_id == c) for c in chats} == {1: False, 2: True}


def test_order_minhash_follows_edits_and_order(spark, odd_documents):
    rng = random.Random(1)
    text = sentence(rng, 400)
    like = lambda a, b: spark.range(1).select(order_minhash.likeness(F.lit(order_minhash.fingerprint(a)), F.lit(order_minhash.fingerprint(b)))).first()[0]
    assert like(text, text) == 1 and like(text, text[:900] + "!" + text[900:]) > 0.8
    assert like(text, sentence(rng, 400)) < 0.1
    pieces = [text[i : i + 100] for i in range(0, len(text), 100)]
    assert like(text, "".join(reversed(pieces))) < 0.7
    assert odd_documents.select(order_minhash.fingerprint_column("text").alias("f")).where("length(f) = 256").count() == odd_documents.count()


def test_every_character_of_a_short_text_counts():
    texts = ["abcdefg"[:n] for n in range(1, 8)]
    texts += [text[:i] + "X" + text[i + 1 :] for text in texts for i in range(len(text))]
    assert len({order_minhash.fingerprint(text) for text in texts}) == len(texts)
    assert all(len(order_minhash.kmer_hashes(text)) == 1 for text in texts)


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_and_unusable_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 8))
    vectors[10:400] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9050, [0.0] * 8), (9100, [float("nan")] * 8), (9150, [None] * 8), (9200, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.round(units[::50] @ units.T, 12)
    near[np.arange(60), np.arange(0, 3000, 50)] = -9
    best = np.argsort(-near, axis=1, kind="stable")[:, :5]
    got = {(r.query_id, r.rank): r.vec_id for r in found}
    assert len(got) == 300 and {q for q, _ in got} == set(range(0, 3000, 50))
    hits = [got[50 * i, k + 1] in best[i] for i in range(60) for k in range(5)]
    assert np.mean(hits) >= 0.9
    assert [got[50, k] for k in range(1, 6)] == [10, 11, 12, 13, 14]
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_ranges_between_equal_vectors_are_not_empty():
    vectors = np.random.default_rng(4).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    index = neighbours.CurveIndex.fit(vectors, 16, 40)
    for limits, keys in zip(index.limits, index.keys(vectors), strict=True):
        held = np.unique(np.searchsorted(limits, keys, side="right"))
        assert len(held) > 20 and held[-1] == len(limits) and (np.diff(held) == 1).all()


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    good = [sentence(rng, rng.randrange(5, 200)) for _ in range(300)]
    bad = [" ".join(w + rng.choice(("###", "$$$", "%%%")) for w in sentence(rng, rng.randrange(20, 200)).split()) for _ in range(60)]
    rows = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad] + [(None, None), ("", None)], "text string, quality int")
    rows = rows.withColumn("statistics", quality.statistics_column("text"))
    model = quality.fit_quality(rows.where("xxhash64(text) % 3 != 0"))
    scored = rows.withColumn("score", model.score_column("statistics"))
    assert scored.where("score BETWEEN 0 AND 1").count() == 362
    assert scored.where("xxhash64(text) % 3 = 0 AND (score >= 0.5) != (quality = 1)").count() <= 2
    assert quality.fit_quality(rows.where("quality = 1")).share == 1 and quality.fit_quality(rows.limit(0)).share == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["blorfing", "blorfen", "blorfs", "zurkel"]  # made up for the test
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randrange(20, 80)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame([*rows, (700, None, None), (701, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.where("doc_id % 3 != 1"))
    scored = model.score(labelled.withColumn("score", F.lit("old")).withColumn("document", F.lit(1))).collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    wrong = [r for r in scored if r.doc_id % 3 == 1 and r.toxic is not None and (r.score >= 0.7) != (r.toxic == 1)]
    assert len(wrong) <= 4
    assert toxicity.fit_toxicity(labelled.limit(0)).score(labelled).where("score = 0").count() == 602
