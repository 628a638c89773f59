"""Tests for atomic multi-table commits and partition-level updates."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from foyer.sources.scratch import materialize, get_checkpoint_folder
from foyer.sources.warehouse import Warehouse, with_write_timestamp
from tests.support.checks import get_physical_plan, settings, unreadable, values
from tests.support.rows import make_df, write_parquet

SCHEMA = "team string, score int"


def make_scores(*pairs):
    return make_df(
        SCHEMA, [{"team": team, "score": score} for team, score in pairs]
    ).coalesce(1)


def make_teams(*names):
    return make_scores(*[(name, 0) for name in names]).select("team")


def read_scores(warehouse: Warehouse):
    return values(warehouse.read("scores"), "team", "score")


def test_republish_overwrites_table_and_keeps_previous_version_readable(
    spark, warehouse
):
    previous_df = warehouse.publish("scores", make_scores(("a", 1)))
    warehouse.publish("scores", make_scores(("b", 2)))

    assert read_scores(Warehouse(spark, warehouse.root)) == [("b", 2)]
    assert values(previous_df, "team", "refreshed_at IS NOT NULL") == [("a", True)]


def test_failed_transaction_rolls_back_all_writes(warehouse):
    warehouse.publish("scores", make_scores(("a", 1)))
    with pytest.raises(InterruptedError), warehouse.transaction() as transaction:
        transaction.replace("scores", make_scores(("b", 2)))
        transaction.replace("other", make_scores())
        assert read_scores(warehouse) == [("a", 1)]
        raise InterruptedError

    assert read_scores(warehouse) == [("a", 1)]
    assert "other" not in warehouse.snapshot().tables


def test_concurrent_write_conflict_fails_later_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("scores", make_scores(("slow", 1)))
        warehouse.publish("scores", make_scores(("fast", 1)))
    assert read_scores(warehouse) == [("fast", 1)]


def test_noop_transaction_does_not_create_commit(spark, warehouse):
    for position in [1, 2, 2, 3, 4, 5, 5, 6]:
        with warehouse.transaction() as transaction:
            transaction.marks["position"] = position
        assert Warehouse(spark, warehouse.root).latest_version() == position


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_upsert_replaces_and_deletes_by_key(warehouse, partition_by):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "scores",
            make_scores(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)),
            partition_by,
        )
        transaction.upsert(
            "scores", make_scores(("a", 3), (None, 3)), make_teams("a", "b", None)
        )
    assert read_scores(warehouse) == [(None, 3), ("a", 3), ("c", 1)]
    assert "Join" not in get_physical_plan(warehouse.read("scores"))

    with warehouse.transaction() as transaction:
        transaction.upsert("scores", make_scores(), make_teams("a", "c", None))
    assert read_scores(warehouse) == []

    with warehouse.transaction() as transaction:
        for score in range(3):
            transaction.append("scores", make_scores(("b", score)))
    assert read_scores(warehouse) == [("b", 0), ("b", 1), ("b", 2)]
    assert len(warehouse.snapshot().folders()) == 1


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(warehouse):
    with settings({"spark.foyer.keyBuckets": "1000"}):
        warehouse.publish("scores", make_scores(("a", 1)), ["team"])
    unaffected_partitions = warehouse.snapshot().folders()
    with unreadable(unaffected_partitions), warehouse.transaction() as transaction:
        transaction.upsert(
            "scores", with_write_timestamp(make_scores(("b", 2))), make_teams("b")
        )
        assert values(transaction.rows_of("scores", make_teams("b")), "score") == [2]
        with pytest.raises(ValueError, match="other partitions"):
            transaction.upsert(
                "scores", with_write_timestamp(make_scores(("a", 3))), make_teams("b")
            )

    assert read_scores(warehouse) == [("a", 1), ("b", 2)]
    assert unaffected_partitions < warehouse.snapshot().folders()


def test_materialized_files_are_deleted_when_transaction_ends(warehouse):
    with warehouse.transaction() as transaction:
        (file_uri,) = transaction.hold(make_scores(("a", 1))).inputFiles()
        assert Path.from_uri(file_uri).exists()
    assert not Path.from_uri(file_uri).exists()


def test_append_rejects_schema_mismatch(warehouse):
    with pytest.raises(
        ValueError, match="score"
    ), warehouse.transaction() as transaction:
        transaction.replace("scores", make_scores())
        transaction.append(
            "scores", make_scores().selectExpr("team", "bigint(score) AS score")
        )


def test_upsert_does_not_modify_external_files(warehouse, tmp_path):
    external_path = tmp_path / "theirs" / "scores.parquet"
    write_parquet(
        external_path, SCHEMA, [{"team": "a", "score": 1}, {"team": "b", "score": 1}]
    )
    original_content = external_path.read_bytes()
    with warehouse.transaction() as transaction:
        transaction.adopt("scores", str(external_path), SCHEMA, ["team"])
        transaction.upsert("scores", make_scores(("a", 2)), make_teams("a"))

    assert read_scores(warehouse) == [("a", 2), ("b", 1)]
    assert list(external_path.parent.iterdir()) == [external_path]
    assert external_path.read_bytes() == original_content


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(make_scores(("a", 1))).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
