"""Language identification: grams, and how often posts are read."""

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import functions as F

from feedlens.operators import langid


def test_grams_are_made_from_text_cleaned_once_per_post(spark, capsys):
    # Texts made up for the test.
    texts = ["", " ", "a", "RT @x: hi  there", "😀 b\n\nÇa va? https://t.co/x #tag", "long words " * 2000]
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    cleaned = ["", "", "a", "hi there", "😀 b ça va?", ("long words " * 2000).strip()]
    got = langid.with_grams(posts)
    expected = {}
    for i, text in enumerate(f" {t} " for t in cleaned):
        grams = [text[at:at + k] for k in (1, 2, 3) for at in range(len(text) - k + 1)]
        expected[i] = [g for g in grams if g.strip(" ")]
    assert {r["id"]: r["_grams"] for r in got.collect()} == expected
    capsys.readouterr()
    got.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "AS _grams" in line]
    assert steps and not any("regexp_replace" in line for line in steps)


def test_posts_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Posts made up for the test: two languages told apart by their words.
    rows = [(i, i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de")
            for i in range(60)]
    schema = "line_id bigint, post_id bigint, text string, lang string"
    posts = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    codes = spark.createDataFrame([("en",), ("de",)], "code string")
    got = langid.identify_languages(posts, codes).collect()
    assert len(got) == 60 and all(r["predicted_lang"] == r["lang"] for r in got)
    assert read.value == 60


def test_batches_are_scored_as_the_model_scores_single_posts(spark):
    # Texts made up for the test, with characters of one to four bytes.
    texts = ["", "a", "the cat", "Ça été déjà", "猫と犬", "😀😀 b", "кот и собака", "x\u0000y", "a 猫 é😀", "the dog " * 3000]
    langs = ["en", "en", "en", "fr", "ja", "en", "ru", "en", "ja", "en"]
    posts = spark.createDataFrame(list(zip(range(10), texts, langs)), "id int, text string, lang string").coalesce(1)
    model = langid.train(posts)
    indexed = StringIndexer(inputCol="lang", outputCol="_label").fit(posts)
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=langid.NUM_FEATURES).transform(
        indexed.transform(langid.with_grams(posts))
    )
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=0.1, predictionCol="_prediction").fit(hashed)
    prior, weights = model.weights()
    assert np.allclose(prior, bayes.pi.toArray(), rtol=0, atol=1e-12)
    assert np.allclose(weights.T, bayes.theta.toArray(), rtol=0, atol=1e-12)
    own = bayes.transform(hashed)
    padded = own.select("id", "_features", "_prediction", langid.padded_text(F.col("text")).alias("padded"))
    rows = padded.orderBy("id").collect()
    features, places = langid.gram_features([r["padded"] for r in rows])
    for i, r in enumerate(rows):
        numbers, counts = np.unique(features[places == i], return_counts=True)
        assert (numbers.tolist(), counts.tolist()) == (r["_features"].indices.tolist(), r["_features"].values.tolist())
    labels = indexed.labels
    assert model.labels == labels
    got = {r["id"]: r["predicted_lang"] for r in langid.predict(model, posts).collect()}
    assert got == {r["id"]: labels[int(r["_prediction"])] for r in rows}
