"""Dictionary matches in texts, against a search of every position."""

from newslens.operators.matching import PIECE, substring_matches


def test_matches_at_every_position(spark):
    # Made-up texts: matches across the cuts between pieces, wide characters, short and absent texts.
    long = "ab" * PIECE + "\n😀abc" + "c" * (PIECE - 7) + "abcab"
    texts = {1: long, 2: "a", 3: "", 4: None, 5: "x" * (PIECE - 1) + "abc", 6: "x" * PIECE + "a", 7: "x" * PIECE}
    words = ["ab", "abc", "ba", "😀a", "\n😀ab"]
    rows = spark.createDataFrame(list(texts.items()), "id int, text string").selectExpr("*", "id as tag")
    dictionary = spark.createDataFrame([(w,) for w in words], "word string")
    expected = sorted((i, at + 1, w) for i, t in texts.items() for w in words
                      for at in range(len(t or "")) if t.startswith(w, at))

    found = substring_matches(rows, ["id"], "text", dictionary, [])
    assert sorted(map(tuple, found.select("id", "pos", "word").collect())) == expected

    kept = substring_matches(rows, ["id"], "text", dictionary, [], carry=["tag"], outer=True).collect()
    assert sorted((r.id, r.pos, r.word) for r in kept if r.word) == expected
    assert {r.id for r in kept if r.tag} == set(texts)
    assert sorted(r.id for r in kept if r.pos is None) == [2, 3, 4]
