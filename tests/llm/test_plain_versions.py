"""Corpus operators and the pipeline against plain Python versions; all texts and addresses are made up."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopsight.llm import importance, licenses, mixing, packing, toxicity, training_order, url_filter
from shopsight.llm.labelled import held_out
from shopsight.llm.tokens import word_vocabulary

WORDS = ("river stone market winter paper garden window silver morning letter bridge candle forest harbour kitchen "
         "ladder mirror needle orchard pencil quarry ribbon saddle timber valley wagon anchor basket copper desert").split()


def prose(rng, sentences):
    return " ".join(f"The {' '.join(rng.choices(WORDS, k=9))} was {rng.randint(0, 999)} years old." for _ in range(sentences))


def test_verdicts_on_addresses(spark):
    rng = random.Random(3)
    hosts = ["a.net", "www.a.net", "example.net", "WWW.Example.NET", "notexample.net", "b.org:80", "b.org", "c.com", "", "c.com:443", "x.b.org"]
    paths = ["", "/", "/en/", "/en/page", "/fr/x", "/de//", "/en", "//", "/" + "long/" * 3000]
    urls = [rng.choice(["http://", "https://", "HTTP://", "", "x://y://"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/en/", "#a"]) for _ in range(600)]
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"), url_filter.Rule("org", "/fr/", "allow")]
    listed = ["https://b.org/en/", "http://www.c.com", "http://example.net/en/", None, "no address"]

    def parts(url):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        return host.lower(), re.split("[?#]", rest[len(host) :])[0]

    def address(url):
        host, path = parts(url)
        return re.sub(r"^www\.|:(80|443)$", "", host) + path.rstrip("/")

    known = {address(u) for u in listed if u and "://" in u}
    expected = collections.Counter()
    for url in [*urls, None]:
        host, path = parts(url)
        fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        verdict = rule.verdict if rule else "block" if host and address(url) in known else "allow"
        expected[url, host, path, rule and rule.name, verdict] += 1
    pages = spark.createDataFrame([(u, "x", "y") for u in [*urls, None]], "url string, host string, hash string")
    found = url_filter.filtered(pages, rules, spark.createDataFrame([(u,) for u in listed], "url string")).collect()
    assert collections.Counter((r.row.url, r.host, r.path, r.rule, r.verdict) for r in found) == expected
    assert {key[3:] for key in expected} >= {("net/", "block"), ("example.net/en/", "allow"), (None, "block"), (None, "allow")}


def test_importance_is_the_ratio_of_two_ngram_models(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS[:4], k=rng.randint(1, 30))) for _ in range(50)] + [None, "", " ".join(WORDS[:4] * 20_000)]

    def grams(text):
        found = (text or "").split()
        return [*found, *zip(found, found[1:])]

    raw = collections.Counter(g for t in texts for g in grams(t))
    good = collections.Counter(g for t in texts[:10] for g in grams(t))
    cells = 1 << importance.CELL_BITS
    base = math.log((raw.total() + cells) / (good.total() + cells))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for r in importance.log_ratios(docs, docs.where("id < 10")).collect():
        expected = sum(base + math.log((good[g] + 1) / (raw[g] + 1)) for g in grams(texts[r.id]))
        assert r.log_ratio == pytest.approx(expected, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 1.0])
def test_sampling_takes_the_greatest_keys(spark, monkeypatch, share):
    monkeypatch.setattr(importance, "RANGES", 4)
    rows = [(i, float(i % 7)) for i in range(200)] + [(7, 1.0)] * 100 + [(999, 1e6), (998, -1e6)]
    found = importance.resampled(spark.createDataFrame(rows, "id long, log_ratio double"), share).collect()
    kept, others = ([r.rank_key for r in found if r.kept is taken] for taken in (True, False))
    assert len(found) == len(rows) and len(kept) == round(len(rows) * share)
    assert min(kept, default=math.inf) >= max(others, default=-math.inf)


def test_sources_are_read_as_often_as_their_weights_ask(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.randint(0, 40)), "big" if i % 3 else rng.choice(["a", "b", None])) for i in range(900)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    reads = collections.Counter(r.row.doc_id for r in found)
    tokens = collections.Counter()
    for _, text, source in rows:
        tokens[source or ""] += len(text.split())
    wanted = mixing.passes(tokens, mixing.weights(tokens, mixing.exponent_for(tokens)))
    for name, n in tokens.items():
        of_source = [(reads[i], len(text.split())) for i, text, source in rows if (source or "") == name]
        assert {times for times, _ in of_source} <= {int(wanted[name]), int(wanted[name]) + 1}
        missing = wanted[name] * n - sum(times * size for times, size in of_source)
        assert -1e-6 <= missing <= 41


def test_toxic_texts_score_higher(spark):
    """Labels of a third of the rows are never learned; those rows are judged."""
    rng = random.Random(4)
    insults = ["you stupid fool", "shut up you idiot", "you are a pathetic loser"]
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        rows.append((i, f"{prose(rng, 2)} {rng.choice(insults) if toxic else 'you are kind'} {prose(rng, 1)}", int(toxic)))
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    scores = toxicity.scored(docs, labels).join(labels, "doc_id", "left").withColumn("held_out", held_out(F.col("doc_id"))).collect()
    assert len(scores) == 1202 and all(0 <= r.score <= 1 for r in scores)
    judged = [(r.score >= toxicity.TOXIC_FROM, bool(r.toxic)) for r in scores if r.held_out and r.toxic is not None]
    assert sum(a == b for a, b in judged) / len(judged) > 0.97


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(6)
    texts = [None, "", prose(rng, 3), prose(rng, 3000), "ünï ✓ \n\t x", *(prose(rng, rng.randint(1, 60)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 1, b"x") for i, t in enumerate(texts)], "doc_id long, text string, first int, ids binary").repartition(5)
    tokenizer = Tokenizer.from_str(word_vocabulary())
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.piece_checksums(docs, word_vocabulary()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for sequence, parts in sequences.items():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)])]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 2048 or sequence == max(sequences)


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    urls = spark.createDataFrame([], "url string")
    ids = docs.withColumnRenamed("doc_id", "id")
    results = [
        url_filter.filtered(urls, [], urls),
        toxicity.scored(docs, labels),
        licenses.scanned(docs),
        packing.piece_checksums(docs, word_vocabulary()),
        training_order.write_shards(docs, word_vocabulary(), str(tmp_path / "shards")),
        importance.resampled(importance.log_ratios(ids, ids)),
    ]
    assert [rows.count() for rows in results] == [0] * 6


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    rng = random.Random(8)
    clean = [prose(rng, 12) for _ in range(40)]
    near = clean[1].replace("years", "days", 1)
    menu = "\n".join(["Home | News | Sport | Contact"] * 30)
    texts = [*clean, clean[0], clean[0].replace(" ", "  "), near, menu, None, ""]
    rows = [(i, t, "web" if i % 3 else None, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, `row` string").write.parquet(f"{tmp_path}/documents.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(left & {0, 40, 41}) == 1 and len(left & {1, 42}) == 1
    assert left - {0, 40, 41, 1, 42} == set(range(2, 40))
