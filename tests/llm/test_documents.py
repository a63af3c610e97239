"""Corpus operators on documents made up here, against brute-force versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm.language_id import identify_languages, learn_languages
from newslens.llm.line_dedup import remove_repeated_lines
from newslens.llm.mixing import mix_documents, raked_weights
from newslens.llm.ngram_join import similar_documents
from newslens.llm.packing import pack, pack_documents
from newslens.llm.quality import learn_quality, score_quality
from newslens.llm.surrogates import replace_entities
from newslens.llm.token_counts import TokenTotals, deleted, inserted, revised
from newslens.llm.tokens import load_encoding, token_ids

# "copy", "key" and "n" clash with names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, key int, n int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, src, None, "x", 1, 2) for i, t, lang, src in rows], SCHEMA)


def prose(seed, words, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(0, 200)
    words = base.split()
    out = [(0, None, None, None), (1, "", "en", "a"), (2, " \n\t ", "en", None), (3, "One", "en", "a"), (None, base, "en", "a")]
    out += [(10 + i, base if i < 3 else " ".join(w if j % 97 != i else "other" for j, w in enumerate(words)), "en", "a")
            for i in range(12)]
    shared = prose(1, 60)
    out += [(50 + i, f"{prose(100 + i, 30 + 40 * i)}\n{shared}\n\n{prose(200 + i, 20)}", "en", "b") for i in range(8)]
    out += [(70, prose(5, 30_000), "en", "b"), (71, "ONE", "en", "b"), (10, base, "en", "a")]
    return out


def test_similar_documents_match_brute_force(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    low = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if all(low[low[i]] == low[i] for i in ids):
            break
    got = [tuple(r) for r in similar_documents(table(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(((i, len(sets[i]), low.get(i)) for i, *_ in rows), key=str)
    assert similar_documents(table(spark, [])).count() == 0


def test_repeated_lines_leave_first_copies(spark, rows):
    long = [prose(7, 60), prose(8, 30), prose(9, 30)]
    rows = [*rows, (100, "\n".join(["start", *long, "end"]), "en", "a"), (101, "\n".join([long[0], "", long[1], "new"]), "en", "a"),
            (102, "\n".join(["x", long[1], long[2], "y", long[2]]), "en", "a"), (103, "\n".join(long[1:2] * 5), "en", "a")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(table(spark, rows)).collect() if r.doc_id is not None}
    assert got[0] == (None, 0) and got[1] == ("", 0) and got[3] == ("One", 0) and got[10] == (rows[5][1], 0) and got[11] == ("", 1)
    assert got[101] == ("\nnew", 2)  # the run goes on past the blank line
    assert got[102] == ("x\ny\n" + long[2], 2)  # 30 words alone are too few
    assert got[103] == (long[1], 4)
    assert got[50][1] == 0 and all(got[50 + i][1] == 1 for i in range(1, 8))
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_rows_that_repeat_count_as_one_document(spark):
    passage = "\n".join(prose(300 + i, 20) for i in range(3))
    twice = (1, f"{prose(310, 20)}\n{passage}\n{prose(311, 20)}", "en", "a")
    docs = table(spark, [twice, twice, (2, f"{prose(312, 20)}\n{passage}\n{prose(313, 20)}", "en", "a")])
    got = sorted((r.doc_id, r.removed_lines) for r in remove_repeated_lines(docs).collect())
    assert got == [(1, 0), (1, 0), (2, 3)]


def test_packing_is_gapless_and_tight(spark, rows):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(TOKENIZER)
    odd = ["it's  a\n\n test 'tis", "<|endoftext|> end", "Größe 123 漢字　\r\n", "", "''s don't  "]
    for text in [*odd, rows[5][1]]:
        assert token_ids(load_encoding(TOKENIZER), text).tolist() == reference.encode(text, add_special_tokens=False).ids
    got = pack_documents(table(spark, rows), TOKENIZER).toPandas()
    assert (got.groupby("sequence_id").length.sum() <= 1024).all()
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all()
    want = sum(len(reference.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert got.length.sum() == want
    assert (got[got.piece > 0].length == 1024).all()
    assert pack_documents(table(spark, []), TOKENIZER).count() == 0


def test_packing_uses_few_sequences():
    lengths = np.random.default_rng(3).integers(1, 257, 20_000)
    sequence, _ = pack(lengths, 256)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 256


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["zur", "ent", "schl"]}  # two invented languages
    draw = random.Random(2)
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang, None) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = learn_languages(table(spark, rows[:60]))
    asked = [*rows[60:], (90, None, "aa", None), (91, "12 !", "aa", None), (92, "", None, None), (93, "x", None, None)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table(spark, asked), model).collect()}
    assert all(got[i][0] == lang for i, _, lang, _ in rows[60:])
    assert [got[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3 and got[93][0] == "aa"
    nothing = learn_languages(table(spark, []))
    assert {r.lang_pred for r in identify_languages(table(spark, asked), nothing).collect()} == {"und"}


def test_quality_tells_junk_from_prose(spark):
    sound = [(i, prose(i, 120), "en", "a") for i in range(60)]
    poor = [(100 + i, " | ".join(prose(i, 60).split()), "en", "a") for i in range(10)]
    poor += [(120 + i, " ".join(["again"] * 80), "en", "a") for i in range(5)]
    docs = table(spark, [*sound, *poor, (200, None, None, None), (201, "", None, None)])
    got = {r.doc_id: r.accepted for r in score_quality(docs, learn_quality(docs)).collect()}
    assert all(got[i] for i, *_ in sound) and not any(got[i] for i, *_ in poor) and not got[200] and not got[201]
    assert score_quality(table(spark, []), learn_quality(table(spark, []))).count() == 0


def test_few_reviews_leave_the_heuristics_their_say(spark):
    sound = [(i, prose(i, 120), "en", "a") for i in range(60)]
    poor = [(100 + i, " | ".join(prose(i, 60).split()), "en", "a") for i in range(10)]
    docs = table(spark, [*sound, *poor])
    reviews = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in score_quality(docs, learn_quality(docs, reviews)).collect()}
    assert all(got[i] for i, *_ in sound) and not any(got[i] for i, *_ in poor)


def test_surrogates_are_consistent(spark):
    # All names, numbers and secrets here are made up for the test.
    mail, card, order = "jo.doe@mail.example.com", "4111111111111111", "4111111111111112"
    texts = [f"Write to {mail} or {mail}, pay {card}.", f"{mail} from 10.20.30.40", f"order {order}", None, "",
             "Frau Anna Muster rief an: +49 (030) 555-1234", 'token = "0123456789abcdef0123456789abcdef"', "plain 2024 text"]
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in replace_entities(docs, "k").collect()}
    assert [got[i].replaced for i in range(8)] == [3, 2, 0, 0, 0, 2, 1, 0]
    assert [got[i].text for i in (2, 3, 4, 7)] == [texts[i] for i in (2, 3, 4, 7)]
    first, second = re.findall(r"\S+@[\w.]+\w", got[0].text)
    assert first == second != mail and first in got[1].text and "10.20.30.40" not in got[1].text
    assert card not in got[0].text and re.search(r"pay 41\d{14}\.$", got[0].text)
    assert re.match(r"Frau \p{L}+".replace(r"\p{L}", r"\w") + r" \w+r rief an: \+49 \(\d{3}\) \d{3}-\d{4}$", got[5].text)
    assert replace_entities(table(spark, []), "k").count() == 0


def test_cards_next_to_other_numbers_are_replaced(spark):
    # All card numbers here are made up for the test, or well-known samples.
    cards = {"4111111111111111 12/27": 1, "4111 1111 1111 1111 123": 1, "no 12 4111-1111-1111-1111": 1, "3782 822463 10005 1234": 1,
             "5555 5555 5555 4444 4111 1111 1111 1111": 2, "4111 1111 1111 1111 10.20.30.40": 2, "4111 1111 1111 1112 123": 0}
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(cards)])
    got = {r.doc_id: r for r in replace_entities(docs, "k").collect()}
    assert [got[i].replaced for i in range(len(cards))] == list(cards.values())
    assert not any(re.search("1111.?1111.?1111|822463|5555.?5555|10.20.30.40", got[i].text) for i in range(len(cards) - 1))
    assert got[0].text.endswith(" 12/27") and got[1].text.endswith(" 123") and got[2].text.startswith("no 12 4")


def test_common_forms_of_secrets_and_phones_are_replaced(spark):
    # All secrets and phone numbers here are made up for the test.
    secrets = ["API_KEY=Zx81Kq02Lm93Np74Rs", "Token: Zx81Kq02Lm93Np74Rs", "Password: hunter2", "PASSWORD='p@ss-w0rd!'", "pwd=1234", "password: ****"]
    phones = ["(555) 123-4567", "+33 6 12 34 56 78", "06 12 34 56 78", "555-123-4567", "020 7946 0958", "+44 20 7946 0958", "+49 (030) 555-1234"]
    plain = ["Nature (2019) 1234-1240", "on 2024-01-02 10:30", "12 34 56 78 90", "a password is short", "+5 10 15"]
    texts = [*secrets, *(f"Call {p} now" for p in phones), *plain]
    got = {r.doc_id: r for r in replace_entities(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]), "k").collect()}
    assert [got[i].replaced for i in range(len(texts))] == [1] * len(secrets + phones) + [0] * len(plain)
    values = [re.split("[=:] ?'?", t)[1].strip("'") for t in secrets] + phones
    assert not any(v in got[i].text for i, v in enumerate(values))
    assert all(re.fullmatch(r"Call [+\d() -]+ now", got[len(secrets) + i].text) for i in range(len(phones)))


def test_raked_weights_meet_targets(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), (None, "x", 5), (None, "y", 50)], "source string, lang string, tokens long")
    target = lambda name, shares: spark.createDataFrame(list(shares.items()), f"{name} string, target double")
    got = raked_weights(cells, {"source": target("source", {"a": 0.5, None: 0.5}), "lang": target("lang", {"x": 0.3, "y": 0.7})}).collect()
    total = Counter()
    for r in got:
        total[r.source] += r.weight * r.tokens
        total[r.lang] += r.weight * r.tokens
    assert {k: round(v, 3) for k, v in total.items()} == {"a": 0.5, None: 0.5, "x": 0.3, "y": 0.7}


def test_mixing_keeps_columns_and_odd_rows(spark, rows):
    docs = table(spark, rows)
    got = mix_documents(docs)
    assert got.columns == [*docs.columns, "topic", "keep_rate"]
    kept = got.collect()
    assert {0, 1, 2} <= {r.doc_id for r in kept} and all(0 < r.keep_rate <= 1 for r in kept)
    assert mix_documents(table(spark, [])).count() == 0


def test_token_totals_survive_repeated_batches(spark, tmp_path):
    counts = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", 3)],
                                   "source string, lang string, tokenizer_version string, tokens long")
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.totals().count() == 0
    assert totals.commit("one", inserted(counts)) and not totals.commit("one", inserted(counts))
    assert totals.commit("two", deleted(counts.where("tokens = 7")).unionByName(revised(counts.where("tokens = 3").withColumn("old_tokens", F.lit(1)))))
    assert sorted(map(tuple, totals.totals().collect()), key=str) == [("a", "en", "v1", 1, 5), (None, None, "v1", 1, 5)]


def test_short_and_rare_names_get_surrogates(spark):
    # All names and addresses here are made up for the test.
    short = [f"{a}{b}" for a in "AEIOU" for b in "bcdfghjklmnpqrstvwxyz"] + ["Անի", "Nuñ"]
    texts = [*(f"Mr {n} came." for n in short), "x@" + "a." * 20_000, "x@" + "a." * 20_000 + "com", "ա@mail.example.com"]
    got = {r.doc_id: r for r in replace_entities(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]), "k").collect()}
    names = [re.fullmatch(r"Mr (\w+) came\.", got[i].text)[1] for i in range(len(short))]
    assert len(set(names)) == len(short) and not set(names) & set(short)
    assert all(new[-1] == old[-1] for new, old in zip(names, short)) and re.match("[Ա-Ֆ][ա-ֆ]", names[-2])
    assert [got[len(short) + i].replaced for i in range(3)] == [0, 0, 1]


def test_token_ids_of_long_white_space():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(TOKENIZER)
    for text in (" " * 1_000_000, "x" + "\n" * 1_000_000 + "y"):
        assert token_ids(load_encoding(TOKENIZER), text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_failed_batches_leave_no_trace(spark, tmp_path):
    counts = spark.createDataFrame([("a", "en", "v1", 5)], "source string, lang string, tokenizer_version string, tokens long")
    totals = TokenTotals(spark, str(tmp_path))
    stranded = inserted(counts).select("source", "lang", "tokenizer_version", "documents", "tokens")
    stranded.write.parquet(f"{totals.deltas}/attempt=failed")  # written, but never committed
    assert totals.commit("one", inserted(counts.where("tokens > 9"))) and totals.totals().count() == 0
    assert totals.commit("two", inserted(counts)) and [r.tokens for r in totals.totals().collect()] == [5]


def test_texts_without_entities_are_not_shuffled(spark, tmp_path):
    # Made-up texts and addresses.
    texts = ["plain words", None, "", "write to ann@example.org", "only a number 7"]
    table(spark, [(i, t, None, None) for i, t in enumerate(texts)]).write.parquet(str(tmp_path / "texts"))
    done = replace_entities(spark.read.parquet(str(tmp_path / "texts")), "k")
    assert {r.doc_id: r.replaced for r in done.collect()} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0}
    plain, joined = done._jdf.queryExecution().optimizedPlan().children().apply(1), done._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert "Join" in joined.toString() and "Join" not in plain.toString()
