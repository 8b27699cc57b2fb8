"""Test that a purge splits each table into retained and quarantined rows and is idempotent."""

import shutil

import pytest

from marketweave.plans.moderation import purge_accounts
from marketweave.sources.tables import read_input
from tests.support import rows


def test_purge_is_lossless_and_idempotent(spark, awkward_data, tmp_path):
    assert (
        purge_accounts(spark, awkward_data, str(tmp_path))
        .filter("removed_rows > 0")
        .count()
        > 5
    )
    for table_name in ("screened_events", "snapshot_edges", "snapshot_vertices"):
        paths = (tmp_path, tmp_path / "quarantine", awkward_data)
        retained_df, quarantined_df, input_df = (
            read_input(spark, str(path), table_name) for path in paths
        )
        assert rows(retained_df.union(quarantined_df)) == rows(input_df)
    shutil.copytree(
        f"{awkward_data}/account_reviews.parquet", tmp_path / "account_reviews.parquet"
    )
    assert rows(purge_accounts(spark, str(tmp_path)).filter("removed_rows > 0")) == []


def test_purge_rejects_overwriting_input(spark, awkward_data):
    with pytest.raises(ValueError, match="input"):
        purge_accounts(spark, awkward_data, f"{awkward_data}/")
