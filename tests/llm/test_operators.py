"""The corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wareshift.llm import decontaminate, langid, lines, mix, quality, secrets, simhash, tokens, urls, warc
from wareshift.llm.urls import UrlRule

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow yew ash".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: plain, copied, near copies, NULLs, blank, one word, repeated rows and a long text."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(60, 200)) for _ in range(60)]
    texts += texts[:5] + [t + " end" for t in texts[5:15]] + [None, "", " \t\n", "One", "one", sentence(rng, 20_000)]
    found = [(i, t, ("en", "de", None)[i % 3], (None, "a", "b", "")[i % 4], "x", "y") for i, t in enumerate(texts)]
    return found + found[:2] + [(None, texts[3], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    prints = [expected_fingerprint(r[1]) for r in rows]
    groups = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and groups[i] != groups[j]:
                old, new = groups[i], groups[j]
                groups = [new if g == old else g for g in groups]
    least = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    want = sorted((str(r[0]), f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, groups))
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups))
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_fingerprints_are_linked_without_pairs(spark):
    centre = 0x0123456789ABCDEF
    near = [centre ^ (1 << i) for i in range(40)] + [centre ^ (7 << 50)]
    prints = spark.createDataFrame([(p,) for p in near], "fingerprint long")
    linked = {frozenset((r.a, r.b)) for r in simhash.links(prints).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in map(tuple, linked))
    assert {x for pair in linked for x in pair} == set(near[:40])


def test_quality_counts_and_rules(docs, rows, nothing):
    def counts(text: str | None) -> tuple:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), inside and len(inside) or 0

    extra = [(900, "a b c a b c d\na b\na b\n\n #x <y>", "en", "a", "", ""), (901, "a a a a", None, None, "", "")]
    table = docs.unionByName(docs.sparkSession.createDataFrame(extra, DOCS))
    texts = {r[0]: r[1] for r in rows + extra if r[0] is not None}
    for r in quality.judged(table).where("doc_id is not null").collect():
        n, chars, symbols, repeated, again = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (n, chars, symbols, repeated)
        if n < 1000:
            assert r.n_repeat_words == again and r.base_failed == (n < 50 or 100 * again > 50 * n)
        assert not (r.base_failed and r.kept)
    assert quality.accepted(table).columns == table.columns
    assert quality.judged(nothing).count() == 0


def test_quality_rejects_what_lies_outside_the_bulk(spark):
    rng = random.Random(1)
    plain = [(i, sentence(rng, 120), "en", "a", "", "") for i in range(200)]
    odd = [(500 + i, " ".join(w.upper() + "***" for w in sentence(rng, 120).split()), "en", "a", "", "") for i in range(5)]
    rejected = {r.doc_id for r in quality.judged(spark.createDataFrame(plain + odd, DOCS)).where("not kept").collect()}
    assert rejected == {r[0] for r in odd}


def test_quality_rejects_a_large_minority_of_odd_texts(spark):
    rng = random.Random(6)
    plain = [(i, sentence(rng, 120), "en", "a", "", "") for i in range(200)]
    odd = [(500 + i, " ".join(w.upper() + "***" for w in sentence(rng, 120).split()), "en", "a", "", "") for i in range(120)]
    rejected = {r.doc_id for r in quality.judged(spark.createDataFrame(plain + odd, DOCS)).where("not kept").collect()}
    assert rejected == {r[0] for r in odd}


def test_quality_judges_rare_languages(spark):
    rng = random.Random(12)
    # Made-up texts: a rare language of twelve ordinary texts and two full of symbols, and a language of one text.
    plain = [(i, sentence(rng, rng.randint(60, 120)) + ".", "small", "web", "", "") for i in range(12)]
    odd = [(100 + i, " ".join("#$%" + w for w in sentence(rng, 80).split()), "small", "web", "", "") for i in range(2)]
    alone = [(200, sentence(rng, 70), "single", "web", "", "")]
    rejected = {r.doc_id for r in quality.judged(spark.createDataFrame(plain + odd + alone, DOCS)).where("not kept").collect()}
    assert rejected == {100, 101}


def test_mix_meets_targets(docs, rows, nothing):
    found = mix.mixture(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    total = sum(r.size for r in found)
    by_source = {}
    for r in found:
        size, target, taken = by_source.get((r.source_size, r.target), (0, 0, 0))
        by_source[(r.source_size, r.target)] = size + r.size, r.target, taken + r.taken
    assert all(size == key[0] and abs(taken - target) <= 1 for key, (size, target, taken) in by_source.items())
    assert abs(sum(key[1] for key in by_source) - total) < 1e-6
    assert sorted(map(str, found)) == sorted(map(str, mix.mixture(docs).collect()))
    assert mix.mixed(docs).agg(F.sum("mix_words")).first()[0] == sum(r.taken for r in found)
    assert mix.mixture(nothing).count() == 0


def test_token_counts_match_the_library(spark, docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["a<|endoftext|>b", "ΑΣ ΣΑΣ", "İstanbul don't 'S", "é ﬁ １２３", "日本語 👍🏽", "\x1c a\x1fb", "'re'll"]
    table = docs.unionByName(spark.createDataFrame([(1000 + i, t, None, None, None, None) for i, t in enumerate(odd)], DOCS))
    texts = {r[0]: r[1] or "" for r in rows} | {1000 + i: t for i, t in enumerate(odd)}
    for r in tokens.token_counts(table, path).where("doc_id is not null").collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids), texts[r.doc_id][:50]
        assert r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 2048)
    assert tokens.token_counts(nothing, path).count() == 0


def test_secrets_match_plain_search(spark, nothing):
    # All keys and passwords here are made up for the test.
    texts = ["password = hunter22 and TOKEN:'abc' secret=token:abcdefgh", "AKIA" + "Q" * 16 + " é " + "0a" * 12, "api_key: x", None, "", "a" * 23, " ".join(f"token={i:06d}" for i in range(400))]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.found_secrets(table, secrets.RULES[:3]).collect():
        text = texts[r.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s) for s in r.secrets] == sorted(want)
    assert secrets.found_secrets(nothing).count() == 0


def test_url_rules(spark):
    rules = [UrlRule("org/", "allow", True), UrlRule("example.org/es/", "block", True), UrlRule("^casino^", "block"), UrlRule("sho*er", "block")]
    pages = {
        "https://www.EXAMPLE.org/es/1?q": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.org/x": ("casino.org", "/x", "org/", "allow"),
        "http://my-casino.net": ("my-casino.net", "", None, "block"),
        "http://casinos.net/#a": ("casinos.net", "/", None, "allow"),
        "http://shopper.net/": ("shopper.net", "/", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(pages)], "page_id long, url string, host string")
    assert [tuple(r)[1:5] for r in urls.judged_urls(table, rules).orderBy("page_id").collect()] == list(pages.values())


def test_repeated_passages_go_once(spark, nothing):
    rng = random.Random(2)
    passages = [[sentence(rng, 15) for _ in range(n)] for n in (3, 4, 12)] + [[". ".join(sentence(rng, 9) for _ in range(7)) + "."]]
    own = [[sentence(rng, 9) for _ in range(12)] for _ in range(12)]
    texts = ["\n".join(o[:6] + passages[i % 4] + o[6:]) for i, o in enumerate(own)]
    others = [None, "", "one line", "short\nlines", "short\nlines", texts[0], "\n".join(passages[1])]
    table = spark.createDataFrame(list(enumerate(texts + others)) + [(None, texts[0]), (5, texts[5])], "doc_id long, text string")
    found = lines.without_repeats(table, removed="removed").collect()
    assert len(found) == len(texts + others) + 2
    left = {r.doc_id: r.text for r in found}
    assert [left[i] for i in range(4)] == texts[:4]
    assert [left[i] for i in range(4, 12)] == ["\n".join(o) for o in own[4:]]
    assert [left[i] for i in range(12, 19)] == others[:5] + ["", ""] and left[None] == ""
    kept = lines.without_repeats(table)
    assert kept.columns == table.columns and kept.count() == len(found) - 3
    assert lines.without_repeats(nothing).count() == 0


def test_repeated_passages_go_from_their_first_line_to_their_last(spark):
    rng = random.Random(9)
    passages = [[sentence(rng, n) for _ in range(count)] for n, count in ((14, 3), (8, 5), (4, 10)) for _ in range(40)]
    own = [[sentence(rng, 9) for _ in range(4)] for _ in range(2 * len(passages))]
    blank = lambda i, text: text.replace("\n", "\n\n") if i % 2 else text
    texts = [blank(i, "\n".join(o[:2] + passages[i % len(passages)] + o[2:])) for i, o in enumerate(own)]
    single = "\n\n".join([sentence(rng, 60), sentence(rng, 60)])
    texts += [single, *(sentence(rng, 9) + "\n\n" + line + "\n\n" + sentence(rng, 9) for line in single.split("\n\n"))]
    texts.append("\n".join(sentence(rng, 3) for _ in range(20_000)))
    left = {r.doc_id: r.text for r in lines.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    later = range(len(passages), len(own))
    assert left == dict(enumerate(texts)) | {i: blank(i, "\n".join(own[i])) for i in later}


def test_text_gathered_from_several_documents_stays(spark):
    rng = random.Random(12)
    whole = [sentence(rng, 6) for _ in range(8)]
    texts = ["\n".join([sentence(rng, 9), *whole[i : i + 2], sentence(rng, 9)]) for i in range(7)] + ["\n".join(whole)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeats(table).collect()} == dict(enumerate(texts))


def test_most_passages_of_over_fifty_words_go_wherever_they_stand(spark):
    rng = random.Random(13)
    clause = lambda: sentence(rng, rng.randrange(3, 16)) + rng.choice([". ", ", ", ". ", "; ", ".\n"])
    prose = lambda words: "".join(clause() for _ in range(words // 6)).rstrip()
    passages = [" ".join((prose(90)).split(" ")[: rng.randrange(51, 80)]) for _ in range(100)]
    texts = [f"{prose(60)[: rng.randrange(50, 200)]} {passages[i % 100]} {prose(60)}" for i in range(300)]
    left = {r.doc_id: r.text for r in lines.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(left[i] == texts[i] for i in range(100))
    gone = [len(texts[i]) - len(left[i]) > len(passages[i % 100]) / 2 for i in range(100, 300)]
    assert sum(gone) >= 0.9 * len(gone)
    assert all(len(texts[i]) - len(left[i]) <= len(passages[i % 100]) for i in range(100, 300))


def test_lines_are_cut_alike_whatever_stands_before(spark):
    rng = random.Random(8)
    passage = [sentence(rng, 6) + ". " for _ in range(6)]
    texts = [before + "".join(passage) for before in ("", "One. ", sentence(rng, 12) + ". ", sentence(rng, 30) + "! ")]
    odd = ["", "\n", "\n\na", "a\n \n\nb. \n c!", "a。b，c. ", "x\r\ny", ". . , a.b "]
    table = spark.createDataFrame([(t,) for t in texts + odd + [t + "\x01" for t in texts + odd]], "text string")
    found = table.select("text", lines._lines(F.col("text")).alias("lines"), lines._lines(F.col("text"), bare=True).alias("bare")).collect()
    assert all("".join(r["lines"]) == r.text and len(r["lines"]) == len(r.bare) for r in found)
    assert all(line.startswith(bare) and not line[len(bare) :].strip() for r in found for line, bare in zip(r["lines"], r.bare))
    assert all([x for x in r["lines"] if x][-6:] == passage for r in found[: len(texts)])
    half = len(found) // 2
    assert [r["lines"][:-1] + [r["lines"][-1] + "\x01"] for r in found[:half]] == [r["lines"] for r in found[half:]]


def test_benchmark_passages_with_changed_words_are_found(spark, docs, nothing):
    rng = random.Random(4)
    item = sentence(rng, 40).split()
    changed = ["other" if i % 13 == 6 else w for i, w in enumerate(item)]
    texts = [sentence(rng, 30) + " " + " ".join(x) + " " + sentence(rng, 700) for x in (item, changed)] + [sentence(rng, 700), " ".join(item[:8]), None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "not there"), (9, None)], "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.id, r["items"]) for r in decontaminate.contaminated(table, benchmark).collect()) == [(0, [7]), (1, [7])]
    assert decontaminate.decontaminated(table, benchmark).count() == 3
    assert decontaminate.decontaminated(table, benchmark.limit(0)).count() == 5
    assert decontaminate.contaminated(nothing, benchmark).count() == 0


def test_benchmark_passages_match_all_pairs(spark):
    rng = random.Random(14)
    word = lambda: rng.choice("abcdefgh")
    items = {i: [word() for _ in range(n)] for i, n in enumerate([1, 2, 3, 5, 7, 9, 10, 12, 15, 16, 20, 30] * 2) if i}
    items[0] = ["zz"]
    texts = []
    for i in range(120):
        held = [w if rng.random() < 0.9 else "x" for w in items[i % len(items)]]
        texts.append([rng.choice("pqrstuvw") + str(rng.randrange(99)) for _ in range(rng.choice([0, 3, 500, 505, 1030]))] + held + ["end"])

    def holds(text: list, item: list) -> bool:
        least = lambda n: n if n < decontaminate.SPAN else math.ceil(n * decontaminate.AGREEING)
        n = min(len(item), decontaminate.OVERLAP)
        parts = [item[i : i + n] for i in range(len(item) - n + 1)]
        return any(sum(a == b for a, b in zip(text[at : at + n], part)) >= least(n) for part in parts for at in range(len(text) - n + 1))

    want = {(i, k) for i, text in enumerate(texts) for k, item in items.items() if holds(text, item)}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.id, k) for r in decontaminate.contaminated(table, benchmark).collect() for k in r["items"]} == want


def test_every_overlap_of_four_words_in_five_gives_a_seed():
    for length in range(decontaminate.SPAN, decontaminate.OVERLAP + 1):
        for changed in itertools.combinations(range(length), length - math.ceil(length * decontaminate.AGREEING)):
            windows = [[start + i in changed for i in range(decontaminate.SPAN)] for start in range(length - decontaminate.SPAN + 1)]
            assert any(not any(c and m == "1" for c, m in zip(window, mask)) for window in windows for mask in decontaminate.MASKS), (length, changed)


def test_a_passage_with_every_fifth_word_changed_is_found(spark):
    rng = random.Random(7)
    item = sentence(rng, 40).split()
    text = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(item))
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    table = spark.createDataFrame([(0, text), (1, sentence(rng, 300))], "doc_id long, text string")
    assert [(r.id, r["items"]) for r in decontaminate.contaminated(table, benchmark).collect()] == [(0, [7])]


def test_languages_of_unseen_texts(spark, nothing):
    rng = random.Random(5)
    vocabulary = {"x": "the of and that with from this".split(), "y": "der und das nicht über ein für".split()}
    text = lambda lang: " ".join(rng.choice(vocabulary[lang]) for _ in range(60))
    train = spark.createDataFrame([(text(k), k) for k in vocabulary for _ in range(150)], "text string, lang string")
    model = langid.fit(train)
    unseen = [(i, text(k), k) for i, k in enumerate("xy" * 50)] + [(900, None, None), (901, "123 !", None), (902, text("x") * 300, "x")]
    found = langid.identified(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: k or "und" for i, _, k in unseen}
    assert langid.fit(nothing) is None
    assert all(0 <= r.score <= 1 for r in found)


def test_copies_of_a_text_count_once_in_the_language_sample(spark):
    rng = random.Random(13)
    copied = [(i, "the same text again", "en", "web", "", "") for i in range(3000)]
    others = [(5000 + i, sentence(rng, 20), lang, "web", "", "") for i in range(300) for lang in ("en", "fr")]
    sample = langid.labelled_windows(spark.createDataFrame(copied + others, DOCS), most=100)
    sizes = sample.groupby("language").size()
    assert sizes.between(60, 200).all() and set(sizes.index) == {"en", "fr"}
    assert (sample["text"] == "the same text again").sum() <= 1


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ü x", "same"), (2, None, "same"), (3, "http://b/", None), (4, "c", ""), (5, "d", "é\r\n\r\nWARC/1.1"), (None, "e", "same"), (2, None, "same")]
    found = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    last = {"same": 2, "": 4, pages[4][2]: 5}
    want = []
    for page, _, html in pages:
        payload, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, "response" if page == original else "revisit", None if page == original else original))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
