"""Passage removal, dataset manifests and collocations against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from myceliq.llm import collocations, jobs, line_dedup, merkle, pii, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PIECES = ["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew", "Été", "日本"]


def documents(count, seed=1):
    """Word salad with shared passages, copies, nulls, odd white space and a word that fills a text."""
    rng = random.Random(seed)
    shared = [[rng.choice(PIECES) + str(rng.randrange(9)) for _ in range(n)] for n in (12, 13, 14, 40, 90)]
    rows = [(None, "no id " * 20, "en", "s", 1), (3, None, None, None, None), (5, "", "en", None, 0), (8, " \t\n\x0b", "fr", "s", 4), (9, "same " * 60, "en", "s", 300)]
    for i in range(10, count):
        words = [rng.choice(PIECES) + rng.choice(["", ",", ".", str(rng.randrange(50))]) for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        text = "".join(w + rng.choice([*[" ", "  ", "\t", "\n"] * 100, "\xa0 "]) for w in words)
        rows.append((i, text, rng.choice(["en", "fr", None]), rng.choice(["s", None]), rng.choice([len(text), None])))
    rows += [(count + i, rows[20][1], "en", "copy", None) for i in range(30)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    named = [r for r in documents(200) if r[0] is not None]
    spark.createDataFrame(named, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/none/documents.parquet")
    return folder, named


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def without_passages(rows, window=13):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i, words in split.items():
        for k in range(len(words) - window + 1):
            part = tuple(words[k : k + window])
            first[part] = min(i, first.get(part, i))
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("split_share", [substring_dedup.HOT_SHARE, 0.0])
def test_passages_of_earlier_documents_go(spark, tables, split_share):
    _, rows = tables
    extra = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "start").withColumnRenamed("lang", "tag")
    got = substring_dedup.remove_repeats(extra, split_share=split_share).collect()
    want = sorted(without_passages([r[:2] for r in rows]))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == want
    assert all(sum(end - start for start, end in r.repeats) == r.n_removed for r in got)
    assert any(r.n_removed >= 90 for r in got)


def test_passages_with_null_and_repeated_ids(spark):
    words = " ".join(f"w{i}" for i in range(20))
    rows = [(None, words), (7, words), (7, words), (7, "x " + words), (8, "y " + words + " z"), (None, "y " + words)]
    got = sorted((r.doc_id or 0, r.n_removed, r.text) for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0, words), (0, 0, "y " + words), (7, 0, words), (7, 0, words), (7, 0, "x " + words), (8, 20, "y z")]


def test_passage_job(spark, tables):
    folder, rows = tables
    got = {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in jobs.documents_without_repeated_passages(spark, folder).collect()}
    assert got == {(i, n, gone, sha(kept)) for i, n, gone, kept in without_passages([r[:2] for r in rows])}
    assert jobs.documents_without_repeated_passages(spark, f"{folder}/none").count() == 0


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, place):
    for level in levels[:-1]:
        pair = place - place % 2
        yield level[pair:place], level[place + 1 : pair + 2]
        place //= 2


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row
    values = [doc_id, source, lang, n_chars if n_chars is None else n_chars + more, text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def manifest_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda x: (x is not None, x or ""))
    trees = {lang: tree([leaf(r) for r in groups[lang]]) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs])
    for n, lang in enumerate(langs):
        for place, row in enumerate(groups[lang]):
            steps = [*path(trees[lang], place), *path(top, n)]
            node = leaf(row, zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for before, after in steps:
                node = sha(*before, node, *after)
            root = top[-1][0]
            yield row[0], leaf(row), trees[lang][-1][0], root, sha(*[x for pair in steps for side in pair for x in side]), node, node == root


def test_manifest_job(spark, tables):
    folder, rows = tables
    got = sorted(map(tuple, jobs.document_manifest(spark, folder).collect()))
    assert got == sorted(manifest_rows([r for r in rows]))
    assert {r[-1] for r in got} == {True, False}
    assert jobs.document_manifest(spark, f"{folder}/none").count() == 0


@pytest.mark.parametrize("count", [1, 2, 5, 8, 9, 31, 65])
def test_manifest_of_many_small_blocks(spark, count):
    rows = [(i // 2 if i % 5 else None, "a", f"{i:04}", i) for i in range(count)]
    got = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root int"), "lang", ["doc_id"], block_bits=2)
    leaves = [r[2] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2]))]
    checked = got.select("leaf", "root", merkle.folded(got["leaf"], got["witness"]).alias("folded")).collect()
    assert sorted(r.leaf for r in checked) == sorted(leaves)
    assert {r.root for r in checked} | {r.folded for r in checked} == {tree(leaves)[-1][0]}


def phrase_scores(rows, least, absorbed, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = Counter()
        for q in candidates:
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    inside[q[i : i + k]] = max(inside[q[i : i + k]], f[q])
        scored = []
        for p in candidates:
            if 100 * inside[p] < absorbed * f[p]:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize(("least", "absorbed", "top"), [(5, 100, 2000), (3, 60, 40)])
def test_collocations(spark, least, absorbed, top):
    rows = [(r[1], r[2]) for r in documents(200, seed=2)] + [("Lone UND", "und")] * 5
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least, absorbed, top).collect()
    assert sorted(map(tuple, got)) == sorted(phrase_scores(rows, least, absorbed, top))
    assert {r.lang for r in got} == {"en", "fr", "und"}


def test_a_full_filter_changes_nothing(spark):
    docs = spark.createDataFrame([(r[1], r[2] or "und") for r in documents(120)], "text string, lang string")
    full, wide = (sorted(map(tuple, collocations.frequent_phrases(docs, 4, bits).collect())) for bits in (15, 26))
    assert full == wide


def test_collocation_job(spark, tables):
    folder, rows = tables
    assert sorted(map(tuple, jobs.document_collocations(spark, folder).collect())) == sorted(phrase_scores([(r[1], r[2]) for r in rows], 100, 100, 2000))
    assert jobs.document_collocations(spark, f"{folder}/none").count() == 0


def test_long_runs_without_spaces_are_pseudonymised_in_time(spark):
    # Made-up text that looks like encoded data, and a made-up address behind it.
    runs = ["x@" + "a." * 50_000, "A" * 1_000_000, "7" * 1_000_000, "a1.b-" * 200_000]
    docs = spark.createDataFrame([(i, f"{run} me@example.org") for i, run in enumerate(runs)], "doc_id long, text string")
    started = time.monotonic()
    for row in pii.pseudonymised(docs, "key").collect():
        assert row.text.startswith(runs[row.doc_id][:1000]) and "me@example.org" not in row.text
    assert time.monotonic() - started < 60


def test_pages_without_an_id_are_archived(spark, tmp_path):
    rows = [(1, "u", "<p>a</p>"), (None, "u", "<p>b</p>"), (3, "u", "<p>a</p>"), (4, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {(1, "revisit", 3, 8), (3, "response", None, 8), (None, "response", None, 8), (4, "response", None, 0)}


def test_line_stage_ranks_words_by_all_documents(spark, monkeypatch):
    seen = []
    count = line_dedup.word_ranks
    monkeypatch.setattr(line_dedup, "word_ranks", lambda docs: seen.append(count(docs)) or seen[0])
    line = "ash birch cedar elm fir oak pine yew"
    docs = spark.createDataFrame([(i, f"{line}\nown{'x' * i}", "en", None, None) for i in range(16)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()}
    assert got == {i: (text, len(text)) for i in range(16) for text in [f"own{'x' * i}" if i else f"{line}\nown"]}
    assert sorted(seen[0][seen[0] > 0]) == [40] * 8
