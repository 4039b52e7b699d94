"""Per-text operators against plain versions of the same definitions. All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm import jobs, language, ngram_lm, rules, sanitise, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def rows(spark, texts, **more):
    data = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, size string")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").toPandas().astype(object).where(lambda x: x.notna(), None)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_spliced_chunks_count_as_the_whole_text(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chance = random.Random(5)
    parts = ["word", " ", "  ", "\n", "\t \n", "<|endoftext|>", "don't", "été", "漢字", "🙂", "12345", "...", "\x1c", "　", "x" * 90, " " * 70]
    for _ in range(150):
        text = "".join(chance.choices(parts, k=chance.randrange(1, 200)))
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert tokens.count_long(tokenizer, text, 64, 16) == expected, text


def test_token_counts_of_odd_texts(spark, tokenizer_json, documents):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [None, "", " ", "a", "a  b", "a \n b ", "<|endoftext|> x", "\n ", "a  b", "z" * 5000, *documents["text"][:150]]
    found = {r[0]: r[1:] for r in tokens.count_tokens(rows(spark, texts), tokenizer_json, chunk=3000, overlap=64).collect()}
    for i, t in enumerate(texts):
        assert found[i] == (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))), t
    assert tokens.count_tokens(rows(spark, []), tokenizer_json).count() == 0


def test_language_model_counts_and_base_scores(spark, odd, documents):
    held = [crc32(str(i).encode()) % 5 == 1 for i in documents["doc_id"]]
    words = [[*WORD.findall((t or "").translate(LOWER)), None] for t in documents["text"]]
    counts = Counter(w for ws, h in zip(words, held) if not h for w in ws)
    n, v = sum(counts.values()), len(counts)
    base = {w: math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for ws in words for w in ws}
    expected = Counter(
        (i, h, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(base[w] for w in ws), 4)) for i, h, ws in zip(documents["doc_id"], held, words)
    )
    found = jobs.language_model_scores(spark, odd).toPandas()
    assert Counter((*r[:5], round(r[5], 4)) for r in found.itertuples(index=False)) == expected
    unseen = found[found.held_out]
    assert unseen.score.sum() > unseen.base_score.sum()
    assert (found.score <= 0).all()


def test_trie_finds_every_value():
    import numpy as np

    random_ = np.random.default_rng(3)
    for size, mask in ((5000, 2**64 - 1), (5000, 2**42 - 1), (1, 2**64 - 1)):
        grams = np.unique(random_.integers(0, 2**64, size, np.uint64) & np.uint64(mask))
        values = random_.integers(1, 2**32, len(grams)).astype(np.uint32)
        trie = ngram_lm.Trie(grams, values)
        assert (trie.search(grams) == values).all()
        others = np.setdiff1d(np.concatenate((grams ^ np.uint64(1), np.array([0, 2**64 - 1], np.uint64))), grams)
        assert not trie.search(others).any()
        assert not ngram_lm.Trie(grams[:0], values[:0]).search(others).any()
        level = ngram_lm.EliasFano(grams, 1 << 64)
        assert (level[np.arange(len(grams))] == grams).all()


def test_scores_follow_their_formula(spark, odd, documents):
    """Every score against plain counts of words and word pairs."""
    held = [crc32(str(i).encode()) % 5 == 1 for i in documents["doc_id"]]
    texts = [[None, *WORD.findall((t or "").translate(LOWER)), None] for t in documents["text"]]
    single = Counter(w for ws, h in zip(texts, held) if not h for w in ws[1:])
    double = Counter(p for ws, h in zip(texts, held) if not h for p in zip(ws, ws[1:]))
    n, v = sum(single.values()), len(single)

    def score(ws):
        return sum(math.log10((double[a, b] + 20 * (single[b] + 0.5) / (n + 0.5 * (v + 1))) / (single[a] + 20)) for a, b in zip(ws, ws[1:]))

    found = jobs.language_model_scores(spark, odd).toPandas()
    assert sorted(found.score) == pytest.approx(sorted(map(score, texts)), rel=1e-6)


def test_probabilities_of_a_context_add_up(spark):
    vocabulary = ["a", "b", "c", "d"]
    train = ["a b a b a c", "b b a", "c d", "a"]
    asked = [f"a {w}" for w in vocabulary] + ["a unseen", "a"]
    docs = rows(spark, train + asked)
    scored = {r.doc_id: r for r in ngram_lm.score_texts(docs, F.col("doc_id") >= len(train)).collect()}
    pair = {w: 10 ** scored[len(train) + i].score for i, w in enumerate([*vocabulary, "unseen", None])}
    n, v = scored[0].train_tokens, 5
    end = {w: 0.0 for w in pair}
    counts = Counter(w for t in train for w in [*t.split(), None])
    after = Counter((x, None) for x in [t.split()[-1] for t in train])
    for w in pair:
        if w:
            p = (counts[None] + 0.5) / (n + 0.5 * (v + 1))
            end[w] = (after[w, None] + 20 * p) / (counts[w] + 20)
    start = 10 ** scored[len(train) + 5].score / ((after["a", None] + 20 * (counts[None] + 0.5) / (n + 0.5 * (v + 1))) / (counts["a"] + 20))
    total = sum(pair[w] / end[w] / start for w in pair if w) + pair[None] / start
    assert total == pytest.approx(1, abs=1e-6)


def base_spans(text):
    """The identifiers by definition, one pattern at a time."""

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(x):
        return re.sub("[^0-9]", "", x)

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in checks.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_identifiers_as_defined(spark, documents):
    chance = random.Random(2)
    made_up = ["a@b.co", "x.y+z@d-e.f.gh", "@", "_k@m.n", "1.2.3.4", "255.255.255.256", "000001.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
               "+1 (555) 010-0199", "+12", "é", " ", ".", "-", "\n", "🙂", "5500000000000004", "0 1 2 3 4 5 6 7 8 9", "word"]
    texts = [None, "", "9" * 30000, "a" * 30000 + "@", "1 " * 20000, *["".join(chance.choices(made_up, k=12)) for _ in range(300)], *documents["text"][:300]]
    found = {r[0]: r[1] for r in sanitise.find_personal_data(rows(spark, texts)).collect()}
    for i, t in enumerate(texts):
        assert [tuple(s)[:3] for s in found[i]] == base_spans(t), t
    table = sanitise.find_personal_data(rows(spark, texts)).where("doc_id = 0")
    assert table.select(F.sha2(sanitise.written_spans(F.col("entities")), 256)).first()[0] == sha256(b"").hexdigest()


def test_terms_that_give_an_entity_away_are_removed(spark):
    filler = ["the report came late", "we met by the river", "prices rose again", "no one asked why", "it rained all day"]
    texts = [f"{f} and Quillon wrote from q@made.up about {f}" for f in filler] + [f"{f}, he said and wrote about it" for f in filler * 40]
    docs = rows(spark, texts)
    found = sanitise.find_personal_data(docs, columns=("doc_id", "text")).withColumn("clean", sanitise.masked(F.col("text"), F.concat("entities", "terms")))
    out = {r.doc_id: r for r in found.collect()}
    assert {s["value"] for s in out[0].terms} == {"quillon", "from"}
    assert out[0].clean == f"{filler[0]} and [TERM] wrote [TERM] [EMAIL] about {filler[0]}"
    assert all(out[i].clean == texts[i] and not out[i].terms for i in range(5, len(texts)))


def test_a_text_with_very_many_identifiers(spark):
    """Made-up addresses; work that grows with the square of their number would take minutes."""
    text = " ".join(f"with x{i % 97}@b.co" for i in range(20000))
    found = sanitise.find_personal_data(rows(spark, [text]), columns=("doc_id", "text"))
    row = found.select("entities", sanitise.masked(F.col("text"), F.col("entities")).alias("clean")).first()
    assert [tuple(s)[:3] for s in row.entities] == base_spans(text)
    assert row.clean == " ".join(["with [EMAIL]"] * 20000)


def test_terms_of_a_rare_entity_are_removed_everywhere(spark):
    """The names and addresses are made up."""
    filler = "the report came late and it rained all day so we met by the river "
    texts = [f"the report of Zarnok came by z@made.up late. {filler * 3}ZARNOK met it", "so Zarnok came late"] + [filler] * 2000
    docs = rows(spark, texts)
    found = sanitise.find_personal_data(docs, columns=("doc_id", "text")).withColumn("clean", sanitise.masked(F.col("text"), F.concat("entities", "terms")))
    out = {r.doc_id: r.clean for r in found.where("doc_id < 3").collect()}
    assert out[0] == f"the report [TERM] [TERM] came by [EMAIL] late. {filler * 3}[TERM] met it"
    assert out[1] == "so [TERM] came late" and out[2] == filler


def test_text_statistics(spark, documents):
    texts = [None, "", "\n\n", "A b\nA b\n c", "one two three four five one two three four five", "a # | x\x0by", "é ü", "same words " * 9, *documents["text"][:200]]
    found = {r[0]: r[1:6] for r in rules.text_statistics(rows(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        at = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if at[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        symbols = sum((t or "").count(c) for c in "#*$%&|<>")
        assert found[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)), t


def test_learned_rules_tell_held_out_texts_apart(spark):
    chance = random.Random(4)
    data = []
    for i in range(1200):
        bad = i % 4 == 0
        data.append((i, int(not bad), chance.uniform(0.3, 0.9) if bad else chance.uniform(0, 0.25), chance.random(), 0.0, chance.uniform(3, 6), 0.1, 100))
    table = spark.createDataFrame(data, "id int, quality int, symbol_share double, repeat_share double, dup_line_share double, mean_word double, short_share double, n_words int")
    learned = rules.learn_rules(table.where("id < 800"))
    assert learned
    wrong = table.where("id >= 800").where(rules.decision(learned) != (F.col("quality") == 1)).count()
    assert wrong <= 4
    assert rules.learn_rules(table.where("quality = 1")) == []
    assert rules.learn_rules(table.limit(0)) == []


def test_languages_of_held_out_texts(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_languages_of_odd_texts(spark):
    model = language.WordModel([("xx", "aba", 5), ("yy", "nono", 5)])
    found = {r[0]: r[1:] for r in language.identify(rows(spark, [None, "", "12 !", "aba", "Nono nonono", "abab"]), model).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0)
    assert [found[i][0] for i in (3, 4, 5)] == ["xx", "yy", "xx"]
    assert all(0 <= s <= 1 for _, s in found.values())
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.identify(docs, language.learn(docs)).count() == 0


def test_scores_are_log_probabilities(spark):
    """Also where one word almost always follows another."""
    scored = ngram_lm.score_texts(rows(spark, ["a b"] * 2489 + ["b"]), F.lit(False)).collect()
    assert all(r.score < 0 and r.base_score < 0 for r in scored)


def test_languages_of_signs_and_of_rare_labels(spark):
    """Made-up words; one language has 1 in 500 of the texts."""
    texts = [("kala mono pulu " * 5, "aa")] * 998 + [("zret vrit krzt " * 5, "bb")] * 2
    docs = spark.createDataFrame([(i, f"{t}{i}", lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.learn(docs, sample=50, vocabulary=4)
    asked = spark.createDataFrame([(0, "½ ² ①"), (1, "krzt vrit"), (2, "mono kala"), (3, None)], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(asked, model).orderBy("doc_id").collect()] == ["und", "bb", "aa", "und"]


def test_blocks_of_texts_store_frequent_words_in_little_room(spark):
    """Made-up texts in which a few words are frequent, as in any language."""
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 200), i -> concat('w', floor(pow(30000, rand(7))))), ' ') AS text"
    )
    for row in ngram_lm._encode(docs.coalesce(1), "doc_id", "text", F.lit(False)).collect():
        block = ngram_lm.Block(row.asDict())
        assert (block.vocabulary[1:] > block.vocabulary[:-1]).all()
        assert len(row["places"]) < 0.9 * len(ngram_lm.pack(block.places.astype("uint32")))
