"""Text operators against brute force and the tokenizer libraries, on rows made up for the tests."""

import hashlib
import os
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from myceliq.functions import lineage
from myceliq.llm import bpe, components, decontaminate, fingerprints, importance, language_id, line_dedup, pii, quality_rules, token_counts, warc

SCHEMA = "doc_id long, text string"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lan", "ser", "mit", "ton", "ra")]
ODD = "aab  \n\t\xa0é日¼²'sS<|>\U0001f600\x00\x0b_-0▁."


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_texts(n):
    rng = random.Random(7)
    return [None, "", " ", "  a", "aaaa" * 50, *("".join(rng.choice(ODD) for _ in range(rng.randrange(50))) for _ in range(n))]


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], SCHEMA)


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    want = roots({x for link in linked for x in link}, linked)
    assert set(got) == set(want)
    assert len({(got[n], want[n]) for n in want}) == len(set(want.values())) == len(set(got.values()))


def test_near_duplicates_match_brute_force(spark):
    base = [prose(i, 80).split() for i in range(12)]
    texts = [None, "", "one TWO", "One two", *(" ".join(w[:j] + ["changed"] + w[j + 1 :]) for w in base for j in (0, 1, 40))]
    got = fingerprints.near_duplicates(frame(spark, texts)).collect()
    prints = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = roots(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


@pytest.mark.parametrize("crowd", [1, 64])
def test_near_links_connect_all_within_the_radius(spark, crowd):
    rng = random.Random(5)
    prints = {rng.getrandbits(63) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << rng.randrange(63) ^ 1 << rng.randrange(63)
            prints.add(p)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in fingerprints.near_links(table, 4, fingerprints.half_ball_keys(4), crowd).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert roots(prints, links) == roots(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])


def test_bpe_gives_the_ids_of_the_tokenizers_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        description = file.read()
    texts = [*odd_texts(300), "a<|endoftext|> b", prose(1)]
    library = Tokenizer.from_str(description)
    rows = bpe.decode(bpe.encode(frame(spark, texts), description), description).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_every_prefix_has_the_count_of_the_sentencepiece_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*odd_texts(80), " " * 50 + "the end" + " " * 33, prose(2)]
    for r in token_counts.prefix_counts(frame(spark, texts), model).collect():
        text = texts[r.doc_id] or ""
        counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert r.n_bytes == len(text.encode()) and r.n_tokens == counts[-1]
        assert [token_counts.tokens_at(r.changes, i) for i in range(len(text) + 1)] == counts
        assert token_counts.longest_prefix(r.changes, 5) == max(i for i, n in enumerate(counts) if n <= 5)


def test_quality_measurements_and_ablations(spark):
    texts = [None, "", "a b c a b c a", "x y\nx y\n\n \nz", "# no * <b>", prose(3), prose(4, 20) + " " + prose(4, 20) + " " + prose(4, 20)]
    rows = {r.doc_id: r for r in quality_rules.ledger(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        got = (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words)
        assert got == (len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
    assert rows[5].failures == 0 and rows[6].failures == 2
    table = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(quality_rules.ledger(frame(spark, texts)), quality_rules.BASE).collect()}
    assert table == {"few_words": (5, 4), "repeated_words": (2, 1)}


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    stems = {"aa": ["milo", "tarke", "sunvel", "droba"], "bb": ["xyqu", "wephi", "zhoct", "gnurm"]}
    text = lambda lang: " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [*(text(lang) for lang in ("aa", "bb") * 10), None, "12 !?", "é"]
    got = {r.doc_id: r for r in language_id.identify(frame(spark, tests), model).collect()}
    assert [got[i].lang_pred for i in range(20)] == ["aa", "bb"] * 10
    assert [got[i].lang_pred for i in (20, 21)] == ["und", "und"] and got[22].lang_pred in stems
    assert all(0 <= r.score <= 1 for r in got.values())


def test_resampling_prefers_target_like_text(spark):
    junk = lambda i: " ".join(f"{w}##" for w in prose(i).split())
    docs = frame(spark, [prose(i) if i % 4 else junk(i) for i in range(200)])
    got = {r.doc_id for r in importance.resample(docs, docs.where("doc_id % 4 != 0 and doc_id < 100"), 0.75).collect()}
    assert got == {i for i in range(200) if i % 4}
    values = [random.Random(2).gauss(0, 5) for _ in range(3000)] + [1.5] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 1500, len(values) - 1):
        assert importance.kth_largest(table, k) == sorted(values, reverse=True)[k - 1]


def test_archived_pages_come_back(spark, tmp_path):
    texts = [None, "", "<p>é</p>", "same", "same", "x" * 3_000_000, "\r\n\r\nWARC/1.1\r\n", "same"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.b/ü {i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    index = warc.normalise_archives(warc.write_archives(pages, f"{tmp_path}/streams"), f"{tmp_path}/members")
    got = {int(r.record_id[9:]): r for r in warc.read_records(index).collect()}
    assert len(got) == len(texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        data, original = (text or "").encode(), last[text or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), warc.digest(data))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == original else ("revisit", f"urn:page:{original}"))
        assert got[i].payload == (data if i == original else None)


def test_repeated_lines_go(spark):
    line, other = prose(10, 30), prose(11, 30)
    near = line.replace(line.split()[3], "other", 1)
    texts = [f"{line}\nshort", f"{other}\n{line.upper()}!\nshort", f"{line}\n{line}", None, "", f"{prose(12, 20)}\n"]
    assert line_dedup.edit_similarity(line.split(), near.split()) == pytest.approx(29 / 30)
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{other}\nshort", 1), 2: ("", 2), 3: (None, 0), 4: ("", 0), 5: (texts[5], 0)}


def changed_lines(words, sizes, copies, seed=5):
    """For each size a line of random ``words`` and ``copies`` of it with one to three words replaced, dropped or added."""
    rng = random.Random(seed)
    lines = []
    for size in sizes:
        line = rng.choices(words, k=size)
        lines.append(" ".join(line))
        for _ in range(copies):
            near = list(line)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(near) - 1)
                near[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
            lines.append(" ".join(near))
    rng.shuffle(lines)
    return lines


SIMILAR_LINES = {
    "few changed words": changed_lines(WORDS, [*range(10, 40)], 4),
    "words in very many lines": changed_lines(WORDS[:12], [12] * 80, 2),
    "many copies of two lines": changed_lines(WORDS, [30, 24], 120),
    "one long word": [f"boilerplate {line}" for line in changed_lines([a + b for a in "bdfgk" for b in "aeiou"], [12] * 50, 2)],
}


@pytest.mark.parametrize("lines", SIMILAR_LINES.values(), ids=SIMILAR_LINES)
def test_similar_lines_match_brute_force(spark, lines):
    words = [line.split() for line in lines]
    near = [(i, j) for i in range(len(lines)) for j in range(i) if min(len(words[i]), len(words[j])) >= 8 and line_dedup.edit_similarity(words[i], words[j]) >= 0.8]
    first = roots(range(len(lines)), near)
    got = {r.doc_id for r in line_dedup.repeated_lines(frame(spark, lines)).collect()}
    assert got == {i for i in first if first[i] != i}


def test_lines_of_one_word_meet_those_of_fitting_length_only():
    sizes = np.repeat(np.arange(10, 1010, 10), 5)
    places = np.tile(np.arange(5), 100) * sizes // 20
    zero = np.zeros(len(sizes), np.int64)
    columns = {"key": zero.astype(np.int32), "hash": np.arange(len(sizes)), "extent": (sizes << line_dedup.PLACE_BITS | places).astype(np.int32), "s0": zero, "s1": zero}
    members = line_dedup.Members(pa.table(columns), 0.8)
    rows = np.arange(len(sizes))
    size, place = members.words, members.place
    met = {(a, b) for one, other, _ in members.pairs(rows, rows + 1, members.after(rows)) for a, b in zip(one.tolist(), other.tolist())}
    assert met == {(a, b) for a in rows for b in range(a + 1, len(rows)) if 5 * min(size[a] - place[a], size[b] - place[b]) >= 2 * (size[a] + size[b])}
    assert np.maximum(0, members.after(rows) - rows - 1).sum() < len(rows) ** 2 / 8


def met_pairs(spark, lines):
    met = line_dedup.met_lines(line_dedup.keyed_lines(frame(spark, lines), 8, 0.8), 0.8)
    return {tuple(sorted((r.hash, r.partner))) for r in met.where("partner is not null").collect()}


def test_unlike_long_lines_are_told_apart_without_their_texts(spark):
    rng, words = random.Random(30), [a + b for a in WORDS[:60] for b in WORDS[:60]]
    lines = [" ".join(rng.choices(words, k=300)) for _ in range(100)]
    assert len(met_pairs(spark, lines)) < 5
    near = lines[0].replace(lines[0].split()[150], "changed")
    assert len(met_pairs(spark, [lines[0], near])) == 1


def test_near_copies_meet_the_same_partners_under_all_words(spark):
    words = prose(31, 60).split()
    copies = [" ".join([*words[:at], first + second, *words[at + 1 :]]) for at in range(40, 60) for first, second in zip(WORDS[:30], WORDS[30:])]
    assert 0 < len(met_pairs(spark, copies)) < 32 * len(copies)


def test_line_numbers_hold_after_texts_without_a_last_line(spark):
    line = prose(13, 30)
    docs = [line, *(t for i, before in enumerate(("", None, "x\n", "\n\n")) for t in (before, f"{line}\n{prose(40 + i, 30)}"))]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, docs).coalesce(1)).collect()}
    assert got == {i: t.split("\n")[1] if i and i % 2 == 0 else t for i, t in enumerate(docs)}


def test_line_search_leaves_its_result_only(spark):
    folder = Path(urlparse(lineage.ensure_checkpoint_dir(spark)).path) / "tables"
    kept = lineage.materialize(frame(spark, [prose(1), prose(1), prose(2)]))
    before = set(folder.iterdir())
    found = line_dedup.repeated_lines(kept)
    assert len(set(folder.iterdir()) - before) == 1 and before <= set(folder.iterdir())
    assert [tuple(r) for r in found.collect()] == [(1, 0)]


def test_words_are_ranked_by_their_number_in_all_texts(spark):
    texts = ["common rare"] + ["common"] * 31
    ranks = line_dedup.word_ranks(frame(spark, texts))
    assert sorted(ranks[ranks > 0]) == [50] and len(ranks) == 1 << line_dedup.COUNTED_BITS


def test_word_counts_take_few_rows(spark):
    text = " ".join(a + b + c for a in WORDS[:25] for b in WORDS[:25] for c in WORDS[:25])
    counts = line_dedup.line_hashes(frame(spark, [text]).coalesce(1), 2).where("line is null")
    assert 0 < counts.count() <= 256


def test_short_lines_go_if_repeated_exactly(spark):
    texts = ["All rights reserved\nthe", "the\nall rights reserved.", "all rights kept\nAll Rights Reserved"]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "the", 2: "all rights kept"}


def test_near_copies_of_a_long_line_are_linked(spark):
    words = prose(20, 400).split()
    texts = [" ".join(words), " ".join([*words[:100], "changed", *words[101:]]), prose(21, 400)]
    got = {r.doc_id: r.n_removed_lines for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 0}


def test_benchmark_items_are_found(spark):
    item, longer = prose(30, 20), prose(31, 70)
    changed = longer.replace(longer.split()[0], "other", 1)
    texts = [f"{prose(1)} {item.upper()}. {prose(2)}", prose(3), None, "", item, f"Before: {changed}", item[:40]]
    items = spark.createDataFrame([(1, item), (2, longer), (3, "too short"), (4, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(frame(spark, texts), items).collect()}
    assert set(got) == {(0, 1), (4, 1), (5, 2)}
    assert got[0, 1].start_word == 60 and got[0, 1].similarity == 1 and got[5, 2].similarity < 1


def test_pseudonyms_keep_formats_and_links(spark):
    # All personal data here is made up for the test.
    texts = ["card 4111 1111 1111 1111, again 4111-1111-1111-1111", "not a card 4111111111111112", "born 1987-02-28 or 28.02.1987, not 1987-02-30",
             "call +1 (017) 555-7713!", "at 10.0.255.1, version 1.2.3", "write ann.b@mail.example.com", None, ""]
    docs = frame(spark, texts)
    got = {r.doc_id: r.text for r in pii.pseudonymised(docs, "key").collect()}
    assert [got[i] for i in (1, 6, 7)] == [texts[i] for i in (1, 6, 7)]
    assert all(got[i] != texts[i] for i in (0, 2, 3, 4, 5))
    cards = ["".join(c for c in part if c.isdigit()) for part in got[0].split(",")]
    assert cards[0] == cards[1] and len(cards[0]) == 16
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(cards[0]))) % 10 == 0
    iso, dotted = got[2].split()[1], got[2].split()[3].strip(",")
    assert iso.split("-") == dotted.split(".")[::-1] and got[2].endswith("not 1987-02-30")
    back = frame(spark, [got[i] for i in range(8)]).select("doc_id", pii.pseudonymise(F.col("text"), "key", back=True).alias("text")).collect()
    assert {r.doc_id: r.text for r in back if r.doc_id != 5} == {i: t for i, t in enumerate(texts) if i != 5}


def test_every_value_has_its_hint(spark):
    # Random pieces that form made-up addresses, dates, numbers and credentials, whole or broken.
    pieces = ["1", "22", "2024", "4111", "-", ".", "/", " ", "+", "@", "a", "F" * 16, "0a" * 16, ":", "\u00e9", "\u0661", "x.org", "10.0.0.1", "987-65-4321", "+49 30 1234", "2024-01-31", "31.01.2024", "4111 1111 1111 1111", "=", "\n"]
    rng = random.Random(1)
    docs = frame(spark, ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(20_000)] + ["", None])
    kinds = [F.count_if(F.col("text").rlike(kind)) for kind in pii.KINDS]
    assert min(docs.select(*kinds).first()) > 100
    assert docs.where(F.col("text").rlike(pii.ANY) & ~F.col("text").rlike(pii.HINT)).count() == 0


def test_empty_tables_and_clashing_columns(spark):
    docs = frame(spark, [prose(1), prose(1), None]).withColumns({c: F.lit("x") for c in ("fingerprint", "key", "hash", "n_removed_lines", "ids", "a")})
    none = docs.limit(0)
    items = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
    for rows, n in ((docs, 3), (none, 0)):
        assert fingerprints.near_duplicates(rows).count() == n
        assert line_dedup.remove_repeated_lines(rows).count() == n
        assert decontaminate.contaminated(rows, items).count() == (2 if n else 0)
        assert decontaminate.contaminated(rows, items.limit(0)).count() == 0
        assert quality_rules.ledger(rows).count() == n
        assert pii.pseudonymised(rows, "key").count() == n
        assert importance.resample(rows, none, 1.0).count() == n
        assert language_id.identify(rows, language_id.LanguageFilter.build({"en": np.zeros(0, np.uint64)})).count() == n


def test_digest_matches_a_known_value():
    assert warc.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1(b"").digest()) == 20
