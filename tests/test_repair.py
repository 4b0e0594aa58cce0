"""Repaired ids and predicted ratings on small tables of made-up reviews."""

import random

from glowpairs.operators import repair

GOOD, BAD = ["lovely", "gentle", "perfect", "soft"], ["burning", "sticky", "broken", "greasy"]
SCHEMA = "product_id string, clean_text string, rating float"


def made_up_reviews(n):
    pick = random.Random(3)
    rows = []
    for i in range(n):
        liked = i % 2
        text = " ".join(pick.choices(GOOD if liked else BAD, k=3) + pick.choices(["it", "was", "so", f"w{i}"], k=6))
        rows.append((f"p{i % 7}", f"{text} {i}", 5.0 if liked else 1.0))
    return rows


def test_ratings_are_predicted_from_other_texts_only(spark):
    rows = made_up_reviews(300)
    rows += [("p8", rows[0][1], None), ("p9", rows[1][1], 9.0), ("p0", rows[0][1], 2.0)]

    def predict(given):
        found = repair.predict_ratings(spark.createDataFrame(given, SCHEMA), features=1 << 10).collect()
        return {(r.product_id, r.clean_text): (r.rating, r.predicted_rating) for r in found}

    got = predict(rows)
    assert len(got) == 302 and got["p0", rows[0][1]][0] == 1.5
    assert got["p8", rows[0][1]] == (None, got["p0", rows[0][1]][1]) and got["p9", rows[1][1]][0] is None
    assert all(1 <= guess <= 5 and (rating is None or abs(guess - rating) < 1.5) for rating, guess in got.values())
    # Another rating of a text changes no prediction for that text.
    changed = predict([(p, t, 5.0 if t == rows[0][1] else r) for p, t, r in rows])
    assert changed["p8", rows[0][1]][1] == got["p8", rows[0][1]][1]


def test_predictions_without_ratings_to_learn_from(spark):
    rows = [("p", "some words", 4.0), ("p", "other words", None), ("q", None, None)]
    found = repair.predict_ratings(spark.createDataFrame(rows, SCHEMA).where("clean_text is not null")).collect()
    assert len(found) == 2 and {r.predicted_rating for r in found if r.rating} == {3.0}
    assert repair.predict_ratings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_restored_ids(spark):
    rows = [("v1", "P1 "), ("v1", "P1"), ("v1", "P2"), ("v1", None), ("v1", " "), ("v2", ""), (None, None), (None, "P3"), ("", None)]
    frame = spark.createDataFrame([(*r, "a text") for r in rows], "asin string, parent_asin string, text string")
    found = sorted((r.parent_asin, r.given_id or "") for r in repair.restore_product_ids(frame).collect())
    assert found == [("P1", " "), ("P1", "P1"), ("P1", "P1 "), ("P1", "v1"), ("P2", "P2"), ("P3", "P3"), ("v2", "v2")]
