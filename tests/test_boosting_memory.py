"""Test task memory usage when fitting boosted trees."""

import weakref

from touchline.models import boosting


def test_training_rows_are_freed_before_fitting_trees(spark, monkeypatch):
    original_binned_sample = boosting._binned_sample
    original_boost = boosting._boost
    table_refs = []
    freed_count = spark.sparkContext.accumulator(0)

    def spy_binned_sample(examples, settings):
        table_refs.append(weakref.ref(examples))
        return original_binned_sample(examples, settings)

    def spy_boost(*args):
        freed_count.add(int(table_refs[-1]() is None))
        return original_boost(*args)

    monkeypatch.setattr(boosting, "_binned_sample", spy_binned_sample)
    monkeypatch.setattr(boosting, "_boost", spy_boost)
    train_df = spark.range(300).selectExpr("id", "id % 3 as target", "id % 2 as cutoff")
    models = boosting.fit_boosted_trees(
        train_df,
        ["id"],
        "target",
        ["id"],
        "cutoff",
        boosting.BoostingSettings(iterations=1),
    )
    assert sorted(models.forests) == ["0", "1"] and freed_count.value == 2
