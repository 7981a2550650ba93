"""Quality rules, pseudonyms, benchmark search, language model and shards on small tables."""

from __future__ import annotations

import math
import random
import re
import unicodedata
import zlib
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, language_model, pseudonyms, quality, sharding
from tests.llm.rows import documents, english, odd_texts, prose


def _counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def _distance(counts, shares):
    own, usual = [n / sum(counts) for n in counts], [*shares, 1 - sum(shares)]
    part = lambda a, m: a * math.log2(a / m) if a else 0
    return math.sqrt(sum(part(a, (a + b) / 2) + part(b, (a + b) / 2) for a, b in zip(own, usual, strict=True)) / 2)


def _distances(text, lang):
    """Distances of characters and common words from the language, counted one by one."""
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    letters = "".join(words)
    kinds = Counter("mark" if c in ".,;:!?'\"()-" else {"Lu": "capital", "Nd": "digit"}.get(
        unicodedata.category(c), "sign" if unicodedata.category(c)[0] in "SP" else "letter") for c in letters)
    counts = [kinds["capital"], kinds["digit"], kinds["mark"], kinds["sign"], len(text) - len(letters), kinds["letter"]]
    if lang not in quality.CHARACTER_SHARES:
        counts = [*counts[:4], 0, counts[4] + counts[5]]
    chars = _distance(counts, quality.CHARACTER_SHARES.get(lang, quality.OTHER_SHARES)) if len(letters) >= 200 else None
    if lang not in quality.COMMON_WORDS or len(words) < 100:
        return chars, None
    common = [words.count(w) + words.count(w.capitalize()) for w in quality.COMMON_WORDS[lang]]
    return chars, _distance([*common, len(words) - sum(common)], quality.WORD_SHARES)


def test_quality_counts_and_verdicts(spark):
    good = [english(i, 300) for i in range(60)]
    shouted = english(99, 300).upper().replace(" ", "!! ")
    texts = odd_texts() + good + [shouted, "\n".join([good[0]] * 3), "a\n\n a\na|b<", "The Of And " * 3 + english(7, 150)]
    table = documents(spark, texts)
    lang = {r.doc_id: r.lang for r in table.collect()}
    rows = {r.doc_id: r for r in quality.quality_verdicts(table).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        chars, words = _distances(text, lang[i])
        assert r.char_distance == (chars and pytest.approx(chars)) and r.word_distance == (words and pytest.approx(words))
        assert r.kept == (not r.base_failed and (chars or 0) <= quality.MAX_CHAR_DISTANCE and (words or 0) <= (
            quality.MAX_WORD_DISTANCE + quality.CHANCE / math.sqrt(max(r.n_words, 1))))
    first = len(odd_texts())
    assert all(rows[i].kept for i in range(first, first + 60))
    assert not rows[first + 60].kept and not rows[first + 61].kept
    assert quality.quality_verdicts(documents(spark, [])).count() == 0


def test_junk_that_is_alone_in_its_language_is_rejected(spark):
    # Made-up junk: random signs, words of no language, and text in capitals.
    draw = random.Random(1)
    signs = " ".join("".join(draw.choices("#*$%&|<>=+^~", k=6)) for _ in range(300))
    letters = " ".join("".join(draw.choices("bcdfgxyz", k=6)) for _ in range(600))
    chinese = "".join(chr(draw.randrange(0x4E00, 0x5000)) + "，" * (i % 12 == 0) for i in range(900))
    rows = [(1, signs, "pt"), (2, signs, None), (3, letters, "fr"), (4, english(1, 300), "en"), (5, english(2, 300), "pt"),
            (6, " ".join(chinese[i:i + 30] for i in range(0, 900, 30)), "zh")]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in verdicts.where("kept").collect()} == {4, 5, 6}


def test_pseudonyms_keep_the_format_and_can_be_undone(spark):
    # Made-up personal data and credentials.
    texts = [None, "", "plain 12345 text", "card 4111 1111 1111 1111, again 4111-1111-1111-1111", "not a card 4111111111111112",
             "born 29/02/2000 or 2000-02-29, never 30/02/2000", "+1 (555) 555-0100 and 10.0.0.255.", "ssn 123-45-6789"]
    hashed = ["mail a.b@mail.example.com", 'token = "0123456789abcdef0123"']
    changed = pseudonyms.pseudonymize(documents(spark, texts + hashed), "key").checkpoint()
    got = [r.text for r in changed.orderBy("doc_id").collect()]
    assert got[:3] == texts[:3] and got[4] == texts[4]
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [shape(x) for x in got[3:6]] == [shape(x) for x in texts[3:6]]
    spaced, dashed = re.findall(r"\d[\d -]+\d", got[3])
    assert spaced.replace(" ", "") == dashed.replace("-", "") != "4111111111111111"
    assert "30/02/2000" in got[5] and "29/02/2000" not in got[5]
    assert not any(secret in " ".join(got[-2:]) for secret in ("a.b@mail", "0123456789abcdef"))
    back = [r.text for r in pseudonyms.pseudonymize(changed, "key", undo=True).orderBy("doc_id").collect()]
    assert back[:len(texts)] == texts
    numbers = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "n"))
    assert numbers.distinct().count() == 1000


def test_one_very_long_address_gets_a_pseudonym(spark):
    # A made-up address with far more domain labels than any real one.
    changed = pseudonyms.pseudonymize(documents(spark, ["mail a@b" + ".c" * 100_000 + " now"]), "key")
    assert re.fullmatch(r"mail user-[0-9a-f]{20}@example\.invalid now", changed.first().text)


def test_cards_next_to_other_numbers_get_pseudonyms(spark):
    # Made-up card numbers, dates and addresses.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/26", "4111111111111111 123", "7 4111111111111111", f"2026 {card} 123 12/26", f"{card} 4012-8888-8888-1881 9",
             f"{card} 10.0.0.1", f"{card} 12/12/1999", f"{card} 123-45-6789", f"12 {card} 7 a.b@mail.example.com"]
    texts += [f"+1 555 123 4567 {card}"]
    texts += [f"{i} {card} {i}" for i in range(1000, 1100)]
    changed = pseudonyms.pseudonymize(documents(spark, texts), "key").checkpoint()
    got = [r.text for r in changed.orderBy("doc_id").collect()]
    for secret in ("4111111111111111", "4012888888881881", "10.0.0.1", "12/12/1999", "123-45-6789", "a.b@mail"):
        assert not any(secret in text or secret in re.sub("[ -]", "", text) for text in got)
    assert not any("1111 1111 1111" in text for text in got)
    assert got[0].endswith(" 12/26") and got[1].endswith(" 123") and got[2].startswith("7 ")
    assert len({text[:16] for text in got[1:2]} | {text[-16:] for text in got[2:3]} | {got[0][:19].replace(" ", "")}) == 1
    back = [r.text for r in pseudonyms.pseudonymize(changed, "key", undo=True).orderBy("doc_id").collect()]
    assert [re.sub(" +", " ", x) for i, x in enumerate(back) if i != 8] == [x for i, x in enumerate(texts) if i != 8]


def test_month_first_dates_and_all_us_phone_forms_get_pseudonyms(spark):
    # Made-up dates, phone numbers and card number.
    texts = ["12/25/1999", "25/12/1999", "1999-12-25", "555 123 4567", "555.123.4567", "555-123-4567", "(555) 123 4567"]
    texts += ["13/13/1999", "123 456 4111 1111 1111 1111"]
    days = [(date(2099, 12, 1) + timedelta(i)).strftime("%m/%d/%Y") for i in range(430)]
    changed = pseudonyms.pseudonymize(documents(spark, texts + days), "key").checkpoint()
    got = [r.text for r in changed.orderBy("doc_id").collect()]
    assert not set(got[:7]) & set(texts) and got[7] == texts[7] and not got[8].endswith("1111 1111 1111")
    month, day, year = got[0].split("/")
    assert got[1:3] == [f"{day}/{month}/{year}", f"{year}-{month}-{day}"] and int(day) > 12
    assert len({re.sub(r"\D", "", text) for text in got[3:7]}) == 1 and len(set(got[9:])) == len(days)
    back = [r.text for r in pseudonyms.pseudonymize(changed, "key", undo=True).orderBy("doc_id").collect()]
    assert [re.sub(" +", " ", x) for x in back] == texts + days


def test_benchmark_items_are_found_whole_and_edited(spark):
    items = [prose(1000 + i, 12 + 5 * i) for i in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (None, prose(1, 60)), (51, "too short")], "item_id long, text string")
    words = items[9].split()
    edited = " ".join([*words[:20], "changed", *words[21:]])
    texts = odd_texts() + [f"{prose(i, 40)} {item} {prose(50 + i, 30)}" for i, item in enumerate(items)]
    texts += [f"{prose(70, 90)}\n{edited}", items[3].encode().upper().decode(), prose(71, 500), items[5][:len(items[5]) // 3]]
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    first = len(odd_texts())
    assert found == {(first + i, i) for i in range(12)} | {(first + 12, 9), (first + 13, 3)}
    assert decontamination.benchmark_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_items_with_two_changed_words_are_found(spark):
    items = [prose(3000 + i, 64) for i in range(300)]
    texts = [" ".join("changed" if j in (15 + i % 5, 40 + i % 7) else w for j, w in enumerate(item.split()))
             for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), benchmark).where("doc_id = item_id").count()
    assert found == 300


def _weighted_similarity(words, item, holders):
    """Share of the item's five-word shingles in the words, each weighing less the more items hold it."""
    shingles = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    own, there = shingles(item), shingles(words)
    return sum(1 / holders[s] for s in own & there) / sum(1 / holders[s] for s in own)


@pytest.mark.parametrize("at_once", [5000, 7])
def test_similarities_do_not_depend_on_how_the_benchmark_is_dealt_out(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    draw = random.Random(9)
    stems = [prose(700 + i, 25).split() for i in range(4)]
    items = [draw.choice(stems) + prose(800 + i, 20).split() for i in range(40)]
    holders = Counter(s for item in items for s in {tuple(item[i:i + 5]) for i in range(len(item) - 4)})
    copies = [[w if draw.random() > 0.03 else "changed" for w in item] for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_leaks(
        documents(spark, [" ".join(copy) for copy in copies]), benchmark).collect()}
    want = {(d, i): _weighted_similarity(copy, item, holders) for d, copy in enumerate(copies) for i, item in enumerate(items)}
    assert got == {pair: pytest.approx(value) for pair, value in want.items() if value >= 0.8}
    assert 10 < len(got) < 40


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote it?"), (2, "who  wrote IT?"), (3, "why"), (4, "")], "item_id long, text string")
    table = documents(spark, ["so who wrote it? who wrote it?", "who wrote", "it? why", None, "whyever"])
    found = decontamination.benchmark_leaks(table, benchmark)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1.0, 1), (0, 2, 1.0, 1), (2, 3, 1.0, 1)]
    assert decontamination.without_leaks(table, benchmark).count() == 5


def test_language_model_counts_and_improves_on_single_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "PART_BYTES", 50_000)
    phrases = [prose(i, 6) for i in range(40)]
    texts = odd_texts() + [" ".join(phrases[(i * k) % 40] for k in range(1, 30)) for i in range(200)]
    rows = language_model.score_documents(documents(spark, texts)).collect()
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    fold = [zlib.crc32(str(i).encode()) % 5 for i in range(len(texts))]
    counts = Counter(w for own, f in zip(tokens, fold, strict=True) if f != 1 for w in own)
    total, types = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold[r.doc_id] == 1, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert language_model.score_documents(documents(spark, [])).count() == 0


def test_totals_above_32_bits_are_exact():
    chunks = 3
    keys = np.array([7], np.uint64).tobytes()[:language_model.KEY_BYTES[1]]
    most = np.array([4_000_000_000], np.uint32).tobytes()
    sent = pa.table({"chunk": range(chunks), "gram": pa.array([1] * chunks, pa.int32()), "part": pa.array([0] * chunks, pa.int32()),
                     "keys": [keys] * chunks, "fit": [most] * chunks, "tune": [most] * chunks})
    totals = language_model._add_up(sent)
    assert totals.column("tokens")[0].as_py() == 24_000_000_000
    assert [np.frombuffer(x, "<u8").tolist() for x in totals.column("fit").to_pylist()] == [[12_000_000_000]] * chunks


def test_shards_are_even_and_grow_by_few_moves(spark, scratch_dir):
    table = documents(spark, odd_texts()[:8] + [prose(i, 20 + i % 90) for i in range(2000)])
    rows = sharding.shard_documents(table, f"{scratch_dir}/map", shards=4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len(rows) == 2008 and max(sizes.values()) < 1.01 * min(sizes.values())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    old = sharding.load_slot_map(spark, f"{scratch_dir}/map")
    new = sharding.save_slot_map(sharding.plan_slots(old.drop("shard"), 5, old), f"{scratch_dir}/map", 2)
    moved = new.alias("n").join(old.alias("o"), "virtual_slot").where("n.shard != o.shard")
    assert moved.agg(F.sum("n.bytes")).first()[0] < 0.3 * sum(sizes.values())
    assert sharding.load_slot_map(spark, f"{scratch_dir}/map").agg(F.max("shard")).first()[0] == 4


def test_kept_documents_have_their_columns_unchanged(spark):
    table = documents(spark, odd_texts() + [english(i, 200) for i in range(20)])
    kept = {r.doc_id for r in quality.quality_verdicts(table).where("kept").collect()}
    good = quality.good_documents(table)
    assert good.columns == table.columns
    assert {r.doc_id: r for r in good.collect()} == {r.doc_id: r for r in table.collect() if r.doc_id in kept}
