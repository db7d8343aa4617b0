"""Tests for streaming reports using incremental batches of the sample landscape data."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from standledger import StoreError, TableStore, load_rules
from standledger.cli import main
from standledger.sources import schemas
from standledger.streaming import reports
from standledger.streaming.deliveries import read_parquet_stream
from tests import sample
from tests.compare import assert_same_rows
from tests.sample import AIR, MERCH

FLUXES = sample.FLAT_ROWS["raw_fluxes"]


class StreamInput:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self._numbers = count()

    def deliver(self, table, rows):
        path = f"{self.folder}/{table}/delivery-{next(self._numbers)}"
        sample.frame(self.spark, self._schema(table), rows).coalesce(1).write.parquet(
            path
        )

    def stream(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return read_parquet_stream(
            self.spark, f"{self.folder}/{table}", self._schema(table), files_per_batch=1
        )

    def _schema(self, table):
        is_star = table in schemas.STAR_TABLES
        return (
            schemas.star_schema(table)
            if is_star
            else schemas.flat_schema(table, ["species"])
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInput(spark, tmp_path)


@pytest.fixture
def caught_up(spark, target):
    def await_and_read(query, table):
        query.awaitTermination()
        return TableStore(spark, target).read(table)

    return await_and_read


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_applied_exactly_once_after_failure(
    inbox, flat, target, caught_up, monkeypatch, stored
):
    def start_query():
        return reports.stream_flat_fluxes(
            inbox.stream("raw_fluxes"), flat.rules, target
        )

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        sample.stop()

    original_commit = TableStore.commit
    inbox.deliver("raw_fluxes", FLUXES[:1])
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", commit_then_fail if stored else sample.stop)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    inbox.deliver("raw_fluxes", FLUXES[1:])
    assert_same_rows(
        caught_up(start_query(), "v_flux_indicators"), flat.flux_indicators()
    )


def test_restart_rejects_different_rules_or_checkpoint(spark, inbox, rules, target):
    inbox.deliver("raw_fluxes", [])
    reports.stream_flat_fluxes(
        inbox.stream("raw_fluxes"), rules, target
    ).awaitTermination()
    with pytest.raises(StoreError, match="different rules"):
        reports.stream_flat_fluxes(
            inbox.stream("raw_fluxes"), load_rules(spark), target
        )

    store = TableStore(spark, target)
    other_target = f"{target}-without-checkpoint"
    TableStore(spark, other_target).commit(store.head.tables, store.head.notes)
    with pytest.raises(StreamingQueryException, match="different checkpoint"):
        reports.stream_flat_fluxes(
            inbox.stream("raw_fluxes"), rules, other_target
        ).awaitTermination()


def test_later_batches_retract_and_restore_stock_change(inbox, star, target, caught_up):
    for amount, expected in [(5.0, [(5,)]), (-8.0, []), (4.0, [(1,)])]:
        inbox.deliver("fluxes", [(2, 1, None, AIR, MERCH, amount)])
        query = reports.stream_star_stock_changes(
            inbox.stream("fluxes"), star.run, star.rules, target
        )
        assert_same_rows(
            caught_up(query, "v_stock_change_indicators").select("flux_tc"), expected
        )


def test_spinup_year_is_recomputed_when_earlier_year_arrives(
    inbox, flat, target, caught_up
):
    def run_report():
        streams = inbox.stream("raw_pools"), inbox.stream("raw_ages")
        return caught_up(
            reports.stream_flat_pools(*streams, flat.rules, target), "v_pool_indicators"
        )

    age_rows = sample.FLAT_ROWS["raw_ages"]
    inbox.deliver("raw_pools", sample.FLAT_ROWS["raw_pools"])
    inbox.deliver("raw_ages", age_rows[-1:])
    assert_same_rows(run_report().where("pool_tc = 100").select("year"), [(2002,)])
    inbox.deliver("raw_ages", age_rows[:-1])
    assert_same_rows(run_report(), flat.pool_indicators())


def test_disturbances_join_fluxes_in_either_arrival_order(
    inbox, flat, target, caught_up
):
    def run_report():
        streams = inbox.stream("raw_disturbances"), inbox.stream("raw_fluxes")
        return caught_up(
            reports.stream_disturbances(*streams, target), "v_disturbance_indicators"
        )

    inbox.deliver("raw_fluxes", FLUXES[:4])
    assert run_report().isEmpty()
    inbox.deliver("raw_disturbances", sample.FLAT_ROWS["raw_disturbances"] * 2)
    assert_same_rows(run_report().select("dist_carbon"), [(16,), (16,)])
    inbox.deliver("raw_fluxes", FLUXES[4:])
    indicators_df = flat.disturbance_indicators()
    assert_same_rows(run_report(), indicators_df.union(indicators_df))


def test_cli_follow_updates_progress_report(spark, inbox, target):
    def make_row(table, year, species, area):
        values = {"source_table": table, "year": year, "species": species, "area": area}
        return tuple(
            map(values.get, schemas.flat_schema("raw_areas", ["species"]).names)
        )

    batches = [
        [make_row("raw_ages", 2002, "Pine", 4.0), make_row("raw_ages", 0, "Fir", 1.0)],
        [
            make_row("raw_ages", 2002, "Pine", 1.0),
            make_row("raw_ages", 2001, "Pine", None),
        ],
        [
            make_row("raw_disturbances", 2003, "Pine", 2.0),
            make_row("raw_errors", 2001, None, None),
        ],
    ]
    options = ["--report", "progress", "--classifiers", "species"]
    for rows in batches:
        inbox.deliver("raw_areas", rows)
        assert main(["follow", str(inbox.folder), target, *options]) == 0
    expected = [("Pine", 2, 2002, 5, 2, 0, 0), (None, 0, None, 0, 0, 0, 1)]
    assert_same_rows(TableStore(spark, target).read("progress"), expected)


def test_long_running_stream_deletes_superseded_partitions(
    inbox, rules, tmp_path, target, caught_up
):
    for _ in range(4):
        inbox.deliver("raw_fluxes", FLUXES[:1])
    query = reports.stream_flat_fluxes(inbox.stream("raw_fluxes"), rules, target)
    assert_same_rows(caught_up(query, "v_flux_indicators").select("flux_tc"), [(48,)])
    assert len(list(tmp_path.glob("target/*/v_flux_indicators/_part=*"))) == 2
