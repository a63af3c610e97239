"""The learned tone of articles."""

import random

from pyspark.ml import PipelineModel

from newslens.operators import tone
from newslens.plans import sentiment
from newslens.plans import tone as jobs
from newslens.session import work_dir
from tests.helpers import data_dir, duck


def test_finds_the_word_that_marks_a_label(spark):
    # Made-up texts of random characters; one word marks each label.
    draw = random.Random(3)
    marks = {"pos": "丰收", "neg": "亏损", "neutral": "会议"}

    def text(label):
        cut, letters = draw.randrange(200), "".join(chr(draw.randrange(0x4E00, 0x5200)) for _ in range(200))
        return letters[:cut] + marks[label] + letters[cut:]

    rows = [(text(label), label) for label in marks for _ in range(400)]
    draw.shuffle(rows)
    data = spark.createDataFrame(rows, "text string, label string")
    path = work_dir(spark, "tone_test")
    tone.train_tone(data.limit(900)).write().overwrite().save(path)
    unseen = spark.createDataFrame(rows[900:], data.schema)
    labelled = tone.label_tone(unseen, PipelineModel.load(path)).collect()
    assert sum(r.label == r.predicted for r in labelled) >= 0.95 * len(labelled)


def test_scores_of_nothing_are_null(spark):
    rows = tone.label_scores(spark.createDataFrame([("pos", "neg")], "label string, predicted string")).collect()
    assert [tuple(r) for r in rows] == [("neg", 0, 1, 0, 0.0, None, 0.0), ("neutral", 0, 0, 0, None, None, None),
                                        ("pos", 1, 0, 0, None, 0.0, 0.0)]


def test_held_out_articles_are_scored_by_both_methods(spark):
    folder = data_dir("sf0.01")
    rows = {(r.method, r.label): r for r in jobs.learned_sentiment_f1(spark, folder).collect()}
    gold = dict(duck(folder).execute("""
        SELECT sentiment, count(*) FROM (
          SELECT min(news_id) AS news_id, arg_min(sentiment, news_id) AS sentiment FROM news_info
          WHERE content IS NOT NULL AND sentiment IN (-1, 0, 1) GROUP BY url)
        WHERE news_id % 5 = 0 GROUP BY sentiment""").fetchall())
    labels = {r.doc_id: r.label or "neutral" for r in sentiment.text_sentiment(spark, folder).collect()}
    held = {r.doc_id: r.label for r in jobs.labelled_articles(spark, folder).where("doc_id % 5 = 0").collect()}
    assert len(rows) == 6
    for value, label in ((-1, "neg"), (0, "neutral"), (1, "pos")):
        assert rows["lexicon", label].n_gold == rows["model", label].n_gold == gold[value]
        assert rows["lexicon", label].n_predicted == sum(labels[i] == label for i in held)
        assert rows["lexicon", label].n_correct == sum(labels[i] == label == held[i] for i in held)
