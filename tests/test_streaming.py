"""Check that streaming jobs match the batch result over their full input, across micro-batches and restarts."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lodemill.linkage import sql as linkage_sql
from lodemill.music.catalogue import Aliases
from lodemill.plans.local import create_local_df
from lodemill.sources.tables import read_table, table_path
from lodemill.sources.versions import Versions
from lodemill.streaming import sql as streaming_sql
from lodemill.streaming.changing_table import MergeOnReadTable, make_combiner
from lodemill.streaming.inputs import Inbox
from lodemill.streaming.job import StreamJob
from lodemill.streaming.linkage import PairCrosstab, PairLinks
from lodemill.streaming.totals import HourlyLabelCounts, PlayTotals, TermCounts
from lodemill.streaming.traffic import Baseline, ConnectionAlerts, StreamingCentres
from lodemill.traffic import sql as traffic_sql
from lodemill.wiki.job import load_term_extractor
from tests.odd_tables import make_page_xml
from tests.support import (
    assert_matches_sql,
    export_files,
    collect_sorted_rows,
    fetch_sql_rows,
)


def run_with_crash_recovery(job: StreamJob, data_dir: str, table: str):
    """Run on every other row, delete the checkpoint commit log, then restart with the rest in a backdated file."""
    rows = pq.read_table(table_path(data_dir, table))
    input_dir = Path(job.inbox.path)
    input_dir.mkdir()

    def write_batch(batch_index: int) -> None:
        batch = rows.take(list(range(batch_index, len(rows), 2)))
        if input_dir.suffix == ".parquet":
            pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        else:
            (input_dir / f"{batch_index}.txt").write_text(
                "".join(f"{line or ''}\n" for line in batch["line"].to_pylist())
            )

    write_batch(0)
    job.run()
    for commit_file in Path(job.output).glob("progress/*/commits/*0*"):
        commit_file.unlink()
    write_batch(1)
    os.utime(*input_dir.glob("1.*"), (0, time.time() - 365 * 86_400))
    return job.run()


@pytest.fixture
def table_job(spark, tmp_path):
    return spark, Inbox(str(tmp_path / "inbox.parquet")), str(tmp_path / "output")


@pytest.fixture
def text_job(spark, tmp_path):
    return spark, Inbox(str(tmp_path / "inbox")), str(tmp_path / "output")


def test_crosstab_counts_every_pair_once(table_job, odd_dir):
    result = run_with_crash_recovery(PairCrosstab(*table_job), odd_dir, "record_pairs")
    assert_matches_sql(result, odd_dir, streaming_sql.CROSSTAB)


def test_empty_input_dir_returns_empty_result(table_job):
    job = PairCrosstab(*table_job)
    Path(job.inbox.path).mkdir()
    assert job.run().collect() == []


def test_links_are_deduplicated_on_redelivery(text_job, sample_dir):
    job = PairLinks(*text_job)
    run_with_crash_recovery(job, sample_dir, "pair_lines")
    [(bad_line_count,)] = fetch_sql_rows(
        sample_dir,
        f"SELECT count(*) FROM ({linkage_sql.VALIDATED_PAIR_LINES}) WHERE verdict = 'bad'",
    )
    assert (
        job.batches.read("quarantine", job.batches.numbers()).count() == bad_line_count
    )
    Path(job.inbox.path, "again.txt").write_text(
        Path(job.inbox.path, "0.txt").read_text()
    )
    assert_matches_sql(job.run(), sample_dir, streaming_sql.LINKS)


def test_play_totals_count_every_line_once(spark, text_job, sample_dir):
    job = PlayTotals(
        *text_job, Aliases.read(spark, table_path(sample_dir, "alias_lines"))
    )
    assert_matches_sql(
        run_with_crash_recovery(job, sample_dir, "play_lines"),
        sample_dir,
        streaming_sql.ARTIST_TOTALS,
    )


def test_late_connections_update_their_hourly_window(spark, table_job, odd_dir):
    job = HourlyLabelCounts(*table_job)
    assert_matches_sql(
        run_with_crash_recovery(job, odd_dir, "net_connections"),
        odd_dir,
        streaming_sql.HOURLY_LABELS,
    )
    null_timestamp_df = spark.read.parquet(f"{job.output}/untimed").select("conn_id")
    assert_matches_sql(
        null_timestamp_df,
        odd_dir,
        "SELECT conn_id FROM net_connections WHERE captured_at IS NULL",
    )


def test_term_counts_and_idf_cover_all_batches(spark, table_job, odd_dir):
    extractor = load_term_extractor(
        spark, table_path(odd_dir, "stop_words"), table_path(odd_dir, "lemma_forms")
    )
    result = run_with_crash_recovery(
        TermCounts(*table_job, extractor), odd_dir, "wiki_dump"
    )
    assert_matches_sql(result, odd_dir, streaming_sql.TERM_COUNTS)


def test_term_counts_from_incoming_xml_files(spark, text_job, odd_dir):
    extractor = load_term_extractor(
        spark, table_path(odd_dir, "stop_words"), table_path(odd_dir, "lemma_forms")
    )
    job = TermCounts(*text_job, extractor)
    Path(job.inbox.path).mkdir()
    dumps = {
        "a [1].xml": make_page_xml("A", "oak oak elm") + make_page_xml("B", "lonely"),
        "b.xml": "",
        "c.xml": make_page_xml("C", "oak ash"),
    }
    for name, xml in dumps.items():
        Path(job.inbox.path, name).write_text(xml)
        job.run()
    rare_term_idf = pytest.approx(np.log(3 / 2))
    assert collect_sorted_rows(job.result()) == [
        ("ash", 1, 1, rare_term_idf),
        ("elm", 1, 1, rare_term_idf),
        ("oak", 3, 2, 0),
    ]


def test_alerts_score_each_line_once_and_detect_unseen_attack(
    spark, table_job, sample_dir
):
    job = ConnectionAlerts(*table_job, read_table(spark, sample_dir, "net_connections"))
    scored_rows = sorted(
        run_with_crash_recovery(job, sample_dir, "connection_lines").collect()
    )
    baseline = Baseline.fit_once(job.history, f"{job.output}/baseline")

    def min_centroid_distance(vector):
        return np.linalg.norm(baseline.centres - vector, axis=1).min()

    encoded_rows = sorted(
        fetch_sql_rows(sample_dir, traffic_sql.ENCODED_INCOMING_CONNECTIONS)
    )
    for row, (line_id, status, vector) in zip(scored_rows, encoded_rows, strict=True):
        assert (row.line_id, row.status, row.threshold) == (
            line_id,
            status,
            baseline.threshold,
        )
        assert row.distance == (
            pytest.approx(min_centroid_distance(vector)) if vector else None
        )
        assert row.alert == (
            row.distance > row.threshold if vector else status == "unseen_category"
        )
    training_alerts = [
        min_centroid_distance(vector) > baseline.threshold
        for _, vector in fetch_sql_rows(sample_dir, traffic_sql.SCALED_FEATURES)
    ]
    assert np.mean(training_alerts) == pytest.approx(0.01, abs=0.001)
    labels = dict(
        fetch_sql_rows(
            sample_dir,
            f"SELECT line_id, label FROM ({traffic_sql.INCOMING_CONNECTIONS})",
        )
    )
    assert np.mean([row.alert for row in scored_rows]) <= 0.06
    assert (
        np.mean(
            [row.alert for row in scored_rows if labels[row.line_id] == "night_siphon"]
        )
        >= 0.7
    )
    quarantined_count = job.batches.read("quarantine", job.batches.numbers()).count()
    assert (
        quarantined_count + len(scored_rows)
        == read_table(spark, sample_dir, "connection_lines").count()
    )


def test_streaming_centroids_match_exponentially_weighted_means(
    spark, table_job, odd_dir
):
    job = StreamingCentres(
        *table_job, read_table(spark, odd_dir, "net_connections"), k=4, half_life=100
    )
    actual_rows = sorted(
        run_with_crash_recovery(job, odd_dir, "connection_lines").collect()
    )
    baseline = Baseline.fit_once(job.history, f"{job.output}/baseline")
    vectors = {
        line_id: vector
        for line_id, _, vector in fetch_sql_rows(
            odd_dir, traffic_sql.ENCODED_INCOMING_CONNECTIONS
        )
        if vector
    }
    line_ids = pq.read_table(table_path(odd_dir, "connection_lines"))[
        "line_id"
    ].to_pylist()
    centroids = baseline.centres
    weights = baseline.sizes
    for batch_index in (0, 1):
        points = np.array(
            [
                vectors[line_id]
                for line_id in sorted(line_ids[batch_index::2])
                if line_id in vectors
            ]
        )
        assignments = np.eye(4)[
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        ]
        assignments *= 0.5 ** (np.arange(len(points))[::-1, None] / 100)
        decayed_weights = weights * 0.5 ** (len(points) / 100)
        weights = decayed_weights + assignments.sum(axis=0)
        centroids = (
            centroids * decayed_weights[:, None] + assignments.T @ points
        ) / weights[:, None]
    np.testing.assert_allclose([row.centre for row in actual_rows], centroids)
    np.testing.assert_allclose([row.weight for row in actual_rows], weights)
    assert sum(row.connections for row in actual_rows) == len(vectors)


def test_total_weight_is_independent_of_batch_size(spark, tmp_path, odd_dir):
    history_df = read_table(spark, odd_dir, "net_connections")
    totals = []
    input_dir = export_files(odd_dir, "connection_lines", tmp_path / "inbox")
    for batch_size in (100, 2):
        job = StreamingCentres(
            spark,
            Inbox(input_dir, files_per_batch=batch_size),
            f"{tmp_path}/{batch_size}",
            history_df,
            k=4,
        )
        totals.append(
            (sum(row.weight for row in job.run().collect()), len(job.batches.numbers()))
        )
    assert totals[0] == (pytest.approx(totals[1][0]), 1) and totals[1][1] > 1


def test_csv_lines_get_unique_ids(spark, text_job, odd_dir):
    job = ConnectionAlerts(
        *text_job, read_table(spark, odd_dir, "net_connections"), k=4
    )
    line_ids = [
        row.line_id
        for row in run_with_crash_recovery(job, odd_dir, "connection_lines").collect()
    ]
    assert (
        len(set(line_ids) - {None})
        == len(line_ids)
        == len(fetch_sql_rows(odd_dir, traffic_sql.INCOMING_CONNECTIONS))
    )


def test_snapshots_reduce_files_read_without_changing_totals(spark, tmp_path):
    schema = "key int, total bigint"
    table = MergeOnReadTable(
        Versions(spark, str(tmp_path)), schema, make_combiner(["key"]), snapshot_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in range(6):
        table.batches.commit(
            batch_id,
            table.upsert(
                batch_id, create_local_df(spark, [(batch_id % 2, batch_id)], schema)
            ),
        )
    assert collect_sorted_rows(table.read()) == [(0, 6), (1, 9)]
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 2
