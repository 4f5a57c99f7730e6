"""Test model training on dense data, where candidate pairs far outnumber places and entities."""

import pytest

from placeknot.plans import training
from tests.crowded_town import ENTITIES, PLACES, write_crowded_town


@pytest.mark.parametrize(
    "job", [training.learn_link_model, training.learn_unlabelled_match_model]
)
def test_candidate_pairs_are_not_checkpointed(spark, tmp_path, monkeypatch, job):
    df_class = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.append(set(df.columns)) or checkpoint(df),
    )
    assert job(spark, write_crowded_town(tmp_path)).count() == PLACES * ENTITIES
    assert not any({"fid", "entity"} <= columns for columns in checkpointed_columns)
