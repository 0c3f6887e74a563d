"""Text operators against the tokenizer libraries, plain regular expressions, brute force and held-out rows."""

import itertools
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import language_id, line_templates, personal_data, piece_codec, shingle_join, source_mix, token_counts

# Made-up texts for the tests: white space, contractions, special strings, bytes without a piece, repeats.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "don't we're 's's 'll've !!'s\n's x", "a<|endoftext|> b  <|endoftext|>", "\0\0a\0",
             "日本語 😀😀 é́ﬁ　x", "x" * 700 + " " * 40 + "zq", "a▁b", "same text", "same text", "1 22 ½ ² १२", "word " * 3000]


@pytest.fixture
def odd_docs(spark):
    rows = [(i if i else None, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def _by_row(df, column):
    return sorted((r.doc_id or 0, r[column]) for r in df.collect())


def test_token_counts_equal_the_library(odd_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)]
    assert _by_row(token_counts.with_token_counts(odd_docs, path), "n_tokens") == want
    assert token_counts.with_token_counts(odd_docs.limit(0), path).count() == 0


def test_random_texts_split_as_the_library_splits(tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = ["".join(rng.choice("'sretdmvl aZ1٣²!\n\t é 中") for _ in range(rng.randrange(90))) for _ in range(3000)]
    counter, specials = token_counts.load_counter(path)
    library = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(counter, specials, texts).tolist() == library


def test_pieces_equal_the_library_and_decode(odd_docs, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = piece_codec.with_pieces(odd_docs, path)
    assert _by_row(got, "pieces") == [(i, library.encode(t or "")) for i, t in enumerate(ODD_TEXTS)]
    assert got.where(~F.col("restored")).count() == 0
    assert piece_codec.with_pieces(odd_docs.limit(0), path).count() == 0


def test_language_of_held_out_texts(spark, sf01, odd_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train_language_model(docs.where(~held))
    right = language_id.with_language(docs.where(held), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    rows = {r.doc_id: r for r in language_id.with_language(odd_docs, model).collect()}
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows.values())
    assert [rows[i or None].lang_pred for i in (0, 1, 2, 3, 13)] == ["und"] * 4 + ["und"]
    empty = language_id.train_language_model(docs.limit(0))
    assert language_id.with_language(odd_docs, empty).where("lang_pred != 'und'").count() == 0


def test_every_language_is_learned(spark, monkeypatch):
    rng = random.Random(6)  # made-up languages, each of a few syllables of its own
    letters = [chr(c) for c in range(0x430, 0x450)]
    speech = {f"l{i:02}": ["".join(rng.choices(letters, k=3)) for _ in range(4)] for i in range(70)}
    rows = [(k, " ".join(rng.choices(s, k=30)), lang, "clash") for k, (lang, s) in enumerate([*speech.items()] * 6)]
    docs = spark.createDataFrame([*rows, (999, "12", "l01", "clash"), (1000, None, None, "clash")], "doc_id long, text string, lang string, _language string")
    model = language_id.train_language_model(docs.where("doc_id < 350"))
    assert model.languages == sorted(speech)
    got = {r.doc_id: r for r in language_id.with_language(docs, model).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang, _ in rows) and {got[i].lang_pred for i in (999, 1000)} == {"und"}
    assert all(r._language == "clash" for r in got.values())
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 100)
    whole = {r.doc_id: r for r in language_id.with_language(docs, model).collect()}
    assert all(whole[k].lang_pred == r.lang_pred and whole[k].score == pytest.approx(r.score) for k, r in got.items())


def test_patterns_equal_plain_expressions(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        n = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else True,
                "card": 16 <= len(n) <= 19 and personal_data.luhn(n), "phone": 8 <= len(n) <= 15}[kind]

    rng = random.Random(7)
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(70)))
             for pool in ("a1.@-+ _%4(9)", "0123456789 -", "+1 2(3)-", "12.5") for _ in range(4000)]
    for text in texts:
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_field_finds_secrets_in_forms_it_has_not_seen(spark):
    rng = random.Random(5)

    def secret(letters, size):  # made up for the test
        return "".join(rng.choice(letters) for _ in range(size))

    hexadecimal, every = "0123456789abcdef", string.ascii_letters + string.digits
    seen = [f'set token = "{secret(hexadecimal, 40)}" here, ask a{i}@b.example or 10.0.0.{i}' for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(seen + ["chapter 12 of 2024, section 4b"] * 9 + [None, ""])], "doc_id long, text string")
    weights = personal_data.train_field(docs)
    forms = ["Bearer {}", "password: '{}'.", 'api_key="{}"', "({})", "x {} 12", "{}"]
    found = total = 0
    for form in forms:
        for letters, size in ((hexadecimal, 32), (hexadecimal, 64), (every, 40)):
            for _ in range(10):
                value = secret(letters, size)
                text = form.format(value)
                total += 1
                found += ("secret", text.index(value), text.index(value) + size) in personal_data.field_spans(text, weights, [])
    assert found >= 0.9 * total, (found, total)
    for clean in ("chapter 12 of 2024, section 4b", "see https://example.org/2024/report-2024-final-version.html", "x" * 900 + "1" + "y" * 900, "(" * 5000 + "1",
                  "ISBN 978-3-16-148410-0 and 3rd-generation-hardware-in-2019"):
        assert not [s for s in personal_data.field_spans(clean, weights, []) if s[0] == "secret"], clean


def test_field_finds_data_in_company(spark, odd_docs):
    rng = random.Random(1)

    def card():  # made-up numbers with a right check digit
        head = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        return next(head + d for d in "0123456789" if personal_data.luhn(head + d))

    lines = [f"pay {card()} now" for _ in range(60)] + [f"call +1 (555) 555-{i:04} or 12 of 34" for i in range(60)]
    lines += [f"from {i}.20.30.40 by u{i}@mail.example.com version 4.0" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")
    weights = personal_data.train_field(docs)
    a, b = card(), card()
    text = f"two cards {a} {b} here"
    found = personal_data.field_spans(text, weights, personal_data.pattern_spans(text))
    assert sorted(text[s:e] for k, s, e in found if k == "card") == sorted([a, b])
    cards = [card() for _ in range(600)]  # in groups of four digits, one after the other
    text = "cards " + " ".join(" ".join(c[i:i + 4] for i in range(0, 16, 4)) for c in cards) + " end"
    found = personal_data.field_spans(text, weights, personal_data.pattern_spans(text))
    assert sorted((s, e) for k, s, e in found if k == "card") == [(6 + 20 * i, 25 + 20 * i) for i in range(600)]
    assert personal_data.field_spans("license version 4.0 of 2024", weights, []) == []
    got = personal_data.with_personal_data(odd_docs, weights).collect()
    assert len(got) == len(ODD_TEXTS) and {r.spans for r in got} == {""}


def test_recurring_lines_keep_their_first_document(spark):
    long = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [(1, f"own first\n{long}\n{long}"), (2, f"{long}\n\nown second"), (3, long.replace("nine", "NINE")), (4, None), (5, ""),
            (None, long), (6, "short line"), (7, "short line"), (8, f"{long} more")]
    rows += [(20 + i, f"page {i} of {i + 5} in total\nunique{i}") for i in range(10)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, dropped_lines int")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got[1] == (rows[0][1], 0) and got[2] == ("\nown second", 1) and got[3] == ("", 1)
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[None] == (long, 0)
    assert got[6] == got[7] == ("short line", 0) and got[8] == (f"{long} more", 0)
    assert got[20] == (rows[9][1], 0) and [got[20 + i] for i in range(1, 10)] == [(f"unique{i}", 1) for i in range(1, 10)]
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_nothing_is_left_of_a_copy(spark):
    def long(k):
        return " ".join(f"{w}{k}" for w in "abcdefghijklmnop").translate(str.maketrans("0123456789", "qrstuvwxyz"))

    text = f"A title\n{long(1)}\n\nBy the author\n{long(2)}\nThe end"
    rows = [(1, f"{long(1)}\nThe end"), (2, text), (3, text), (4, f"A title\n{long(3)}\n{long(1)}"),
            (5, f"A title\n{long(2)}\nBy another author"), (6, "A title\nThe end")]
    rows += [(10 + i, f"Menu\nown{'abcdefghij'[i]}") for i in range(10)] + [(30, "Menu\nowna")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got[1] == (rows[0][1], 0) and got[2] == (text.replace(long(1) + "\n", ""), 1) and got[3] == ("", 5)
    assert got[4] == (f"A title\n{long(3)}", 1) and got[5] == ("By another author", 2) and got[6] == ("A title\nThe end", 0)
    assert got[10] == ("Menu\nowna", 0) and got[11] == ("ownb", 1) and got[30] == ("", 2)


def test_lines_are_shuffled_once_to_find_their_templates(spark):
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    docs = spark.createDataFrame([(1, line), (2, line.replace("nine", "9")), (3, "another line")], "id long, line string")
    parts, short = line_templates.template_parts(line_templates.template_words(F.col("line")))
    found = line_templates._recurring_templates(docs.select("id", F.lit(0).alias("at"), parts.alias("parts"), short.alias("short")), 2, 10)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {(r.id, r.first) for r in found.collect()} == {(1, 1), (2, 1)}


def test_a_dropped_template_stays_in_its_first_document(spark):
    rng = random.Random(3)
    number = itertools.count()

    def words(n):  # made-up words without digits, all different
        return ["".join("abcdefghij"[int(d)] for d in str(next(number))) + "x" for _ in range(n)]

    fixed, other = words(15), words(12)
    # Twelve documents whose variable stretch is text in some and numbers in others; two that share twelve fixed words.
    docs = [" ".join(fixed[:12] + (["7", "8", "9"] if i % 2 else words(3))) for i in range(12)]
    docs += [" ".join(other[:9] + (words(3) if i else ["1", "2", "3"]) + other[9:]) for i in range(2)]
    for _ in range(25):  # lines that change one stretch after the other, so that neighbours share templates and others don't
        line = words(19)
        for k in rng.choices(range(4), k=rng.randrange(2, 7)):
            docs.append(" ".join(line))
            line[3 + 4 * k:7 + 4 * k] = words(4) if rng.random() < 0.8 else line[3 + 4 * k:7 + 4 * k]
    rng.shuffle(docs)
    table = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(docs)], "doc_id long, text string, _dropped int, gone int")
    got = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(table).collect()}
    keys = {r.doc_id: {k.key: k.short for k in r.keys}
            for r in table.select("doc_id", line_templates.template_keys(F.col("text")).alias("keys")).collect()}
    assert len({(k, short) for found in keys.values() for k, short in found.items()}) == len({k for found in keys.values() for k in found})
    stays = []
    for i in range(len(docs)):  # brute force: a line goes for an earlier one that stays and shares a long template
        goes = any(not short and k in keys[j] for j in stays for k, short in keys[i].items())
        assert got[i] == goes, i
        stays += [] if goes else [i]
    assert 40 < len(stays) < len(docs) - 20


def _classes(docs, size, least):
    """Brute force: every pair of sets."""
    sets = {}
    for name, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[name] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    label = {name: name for name in sets}
    names = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                both = len(sets[a] & sets[b])
                if label[a] < label[b] and both and 100 * both >= least * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return {name: (len(sets[name]), label[name]) for name in sets}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    docs = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, "one two three")]
    for base in range(12):
        words = passage[:rng.choice([0, 60])] + rng.choices(vocabulary, k=rng.randrange(5, 150))
        for _ in range(9):  # a drifting chain of near copies
            docs.append((len(docs), " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string").repartition(5)
    for size, least in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(df, size, least).collect()}
        assert got == _classes(docs, size, least)
    assert shingle_join.similar_documents(df.limit(0)).count() == 0


def test_repeated_rows_stay_once(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (2, text), (3, "another text"), (3, "another text"), (3, "and its second part")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == [(1, text), (3, "and its second part"), (3, "another text")]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(600)] + [(601, "w " * 900, "a"), (602, None, "a"), (602, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, [3, 1, 2], 1.5)
    got = mix.docs.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    for source, target in mix.targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 2
        assert target <= 2 * mix.sizes[source]
    assert sum(mix.targets.values()) == pytest.approx(1.5 * sum(mix.sizes.values()))
    assert sorted(map(str, source_mix.mix_sources(docs, [3, 1, 2], 1.5).docs.collect())) == sorted(map(str, got))
    assert source_mix.mix_sources(docs.limit(0), [1], 1.0).docs.count() == 0


def test_flow_takes_overlapping_sources_at_the_lowest_cost():
    # b can only take the shared documents, so a has to leave them to it and repeat nothing.
    flow = source_mix.route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, 2)
    assert flow == {(("a",), "a"): 100, (("a", "b"), "a"): 0, (("a", "b"), "b"): 100}
    flow = source_mix.route({("a",): 10, ("a", "b"): 10}, {"a": 30, "b": 10}, 2)
    assert sum(n for (p, _), n in flow.items() if p == ("a",)) == 20 and sum(flow.values()) == 40


def test_hashes_are_those_of_whole_words():
    texts = ["a b c d e", "", "  a\tb ", "É é A a"]
    hashes, ends = shingle_join.word_hashes(texts)
    assert np.diff(ends, prepend=0).tolist() == [5, 0, 2, 4]
    assert hashes[0] == hashes[5] == hashes[9] == hashes[10] and hashes[7] != hashes[8]


def test_piece_codec_remembers_a_bounded_number_of_words(tokenizer_dir):
    codec = piece_codec.load_codec(f"{tokenizer_dir}/piece_bpe_32k.model")
    for start in range(0, 160_000, 40_000):  # made-up words, none twice
        codec.encode([" ".join(f"w{i}" for i in range(start, start + 40_000))])
    assert len(codec.words) < 130_000
    codec.forget()
