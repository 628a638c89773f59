"""Tests for the lifecycle of intermediate tables on shared storage."""

from pathlib import Path

import pytest

from foyer.operators.components import connected_components
from foyer.sources.scratch import materialize, get_checkpoint_folder, working_tables
from tests.support.checks import values


@pytest.fixture
def new_tables(spark):
    def list_table_paths() -> set[Path]:
        return {
            marker.parent
            for marker in Path(get_checkpoint_folder(spark)).glob("*/*/_SUCCESS")
        }

    initial_paths = list_table_paths()
    return lambda: len(list_table_paths() - initial_paths)


def test_scope_exit_deletes_intermediate_tables_and_keeps_result(spark, new_tables):
    with working_tables(spark) as results:
        with working_tables(spark) as inner_results:
            doubled_df = materialize(
                materialize(spark.range(3)).selectExpr("2 * id AS id"), inner_results
            )
            assert new_tables() == 2
        assert new_tables() == 1
        result_df = materialize(doubled_df.filter("id > 0"), results)

    assert new_tables() == 1
    assert values(result_df, "id") == [2, 4]


def test_failed_scope_cleans_up_only_its_own_tables(spark, new_tables):
    existing_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError), working_tables(spark):
        materialize(existing_df)
        raise RuntimeError

    assert new_tables() == 1
    assert values(materialize(existing_df), "id") == [0]


def test_connected_components_keeps_only_result_table(spark, new_tables):
    components_df = connected_components(
        spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    )
    assert new_tables() == 1
    assert values(components_df, "count(*)", "count(DISTINCT component)") == [(21, 1)]
