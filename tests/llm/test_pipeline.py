"""The whole corpus pipeline, and single operators against plain versions row by row."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from newslens.llm.line_dedup import remove_repeated_lines
from newslens.llm.packing import pack_documents
from newslens.llm.token_counts import count_tokens

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(4000)}" for _ in range(words))


def folder_of(spark, path, rows):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path, monkeypatch):
    # One topic and source, so that mixing has nothing to even out.
    clean, shared = {i: prose(i, 150) for i in range(40)}, prose(99, 70)
    rows = [(i, t, "a") for i, t in clean.items()]
    rows += [(100, clean[3], "a"), (101, clean[4] + " more", "a"), (7, clean[7], "a")]  # copies, and a repeated row
    rows += [(110 + i, f"{prose(110 + i, 100)}\n{shared}", "a") for i in range(3)]
    rows += [(200, None, "a"), (201, "", "a"), (202, " \n ", "a"), (None, prose(300, 150), "a"), (203, " | ".join(prose(5, 80).split()), "a")]
    kept = {}
    stages = [(name, lambda s, d, f, name=name, stage=stage: kept.setdefault(name, stage(s, d, f))) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, folder_of(spark, tmp_path, rows)).toPandas()
    ids = lambda name: {r.doc_id for r in kept[name].select("doc_id").collect()}
    assert ids("quality classifier") == {*clean, 100, 101, 110, 111, 112, None}
    texts = {r.doc_id: r.text for r in kept["line dedup"].collect()}
    assert 100 not in texts and shared in texts[110] and shared not in texts[111] and shared not in texts[112]
    assert ids("n-gram Jaccard join") == {*clean, 110, 111, 112, None}
    assert {None if np.isnan(i) else int(i) for i in packed.doc_id} == {*clean, 110, 111, 112, None}
    assert all(frame.columns == ["doc_id", "text", "lang", "source", "n_chars"] for name, frame in kept.items() if "packing" not in name)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, [])).count() == 0


def test_pieces_and_counts_match_the_tokenizer(spark):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    texts = {1: None, 2: "", 3: "Größe 漢字 \r\n", 4: prose(1, 300), 5: prose(2, 3000)}
    docs = spark.createDataFrame([(i, t, None, "a", None) for i, t in texts.items()], DOCUMENTS)
    want, total = [], 0
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        total, ids = total + len(ids), [*ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        want += [(i, k, s, e - s, zlib.crc32(np.array(ids[s:e], "<u4").tobytes())) for k, (s, e) in enumerate(zip(cuts, cuts[1:]))]
    got = pack_documents(docs, TOKENIZER).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == want
    assert sum(r.tokens for r in count_tokens(docs, TOKENIZER, "v1").collect()) == total


def test_line_runs_match_all_runs(spark):
    draw, least = random.Random(4), 6
    line = lambda: draw.choice(["a b", "c", "d e f", "g", "", "h i"])
    texts = {i: "\n".join(line() for _ in range(draw.randrange(1, 14))) for i in range(60)}
    runs, first = [], {}
    for i, text in texts.items():
        lines = [(at, x) for at, x in enumerate(text.split("\n")) if x]
        for s in range(len(lines)):
            for e in range(s + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[s:e])
                if sum(len(x.split()) for x in run) >= least:
                    runs.append((i, s, run, [at for at, _ in lines[s:e]]))
                    first.setdefault(run, (i, s))
    gone = {(i, at) for i, s, run, places in runs if first[run] < (i, s) for at in places}
    assert len(gone) > 20
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCUMENTS)
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs, min_words=least).collect()}
    removed = Counter(i for i, _ in gone)
    assert got == {i: ("\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in gone), removed[i]) for i, t in texts.items()}
