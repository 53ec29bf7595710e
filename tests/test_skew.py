"""Test that shuffles stay balanced with a third of the rows on one key and auto-broadcast disabled."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id, struct

from rinkhouse.analytics import (
    first_to_n,
    form,
    game_logs,
    leads,
    manpower,
    play_stats,
    players,
    teams,
)
from rinkhouse.operators import rows as row_operators
from rinkhouse.operators import sequences
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.revisions import get_latest_revisions
from rinkhouse.plans import analytics, analytics_sql, loads_sql, quality_sql
from rinkhouse.quality import scores
from rinkhouse.schemas import PLAY_KEY_COLUMNS
from rinkhouse.sources.folders import materialize
from rinkhouse.warehouse import read_tables
from tests.support import (
    SOURCE_TABLES,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NUM_PARTITIONS = 24
LARGE_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.files.minPartitionNum": str(NUM_PARTITIONS),
    "spark.sql.files.openCostInBytes": "1",
}
PLAYS, ROSTER = "play_by_play", "game_roster"


@pytest.fixture(scope="module")
def skewed(league, tmp_path_factory):
    """Write a skewed dataset and return its directory.

    A third of the plays belong to one game and another third are duplicates of one goal. The
    roster and games tables have similar hot keys.
    """
    output_dir = tmp_path_factory.mktemp("skewed")
    connection = connect_duckdb(league)

    def skew_column(column, table):
        hot_key_sql = f"(SELECT mode({column} ORDER BY {column}) FROM {table})"
        return f"if(hash(t, '{column}') % 3 = 0, {hot_key_sql}, {column}) AS {column}"

    skew_queries = {
        PLAYS: f"""SELECT * REPLACE ({skew_column("game_id", PLAYS)}) FROM play_by_play t
            UNION ALL SELECT goal.* FROM range(14000),
            (FROM play_by_play SEMI JOIN games USING (game_id)
             WHERE play_detail_home_score = 1 ORDER BY ALL LIMIT 1) goal""",
        ROSTER: f"""SELECT * REPLACE ({skew_column("game_id", PLAYS)}, {skew_column("player_id", ROSTER)})
            FROM game_roster t""",
        "games": f"SELECT * REPLACE ({skew_column('home_team_id', 'games')}) FROM games t",
    }
    for name in SOURCE_TABLES:
        query = f"FROM ({skew_queries.get(name, f'FROM {name}')}) ORDER BY hash(row_number() OVER ())"
        connection.execute(
            f"COPY ({query}) TO '{output_dir}/{name}.parquet' (ROW_GROUP_SIZE 2048)"
        )
    return str(output_dir)


@pytest.fixture
def large_cluster(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_ROWS_PER_CUT", 4)
    monkeypatch.setattr(row_operators, "COPIES_PER_BLOCK", 100)
    with settings(spark, LARGE_CLUSTER_CONFIG):
        yield spark


def get_shuffle_partition_sizes(node):
    """Yield the partition sizes, in bytes, of each shuffle under a node of an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        yield from get_shuffle_partition_sizes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from get_shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from get_shuffle_partition_sizes(node.children().apply(index))


def max_partition_fraction(df):
    """Return the largest shuffle partition's size as a fraction of the query's largest shuffle."""
    shuffle_sizes = list(
        get_shuffle_partition_sizes(df._jdf.queryExecution().executedPlan())
    )
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


def latest_plays(plays):
    return get_latest_revisions(
        plays.filter("game_id IS NOT NULL"), PLAY_KEY_COLUMNS, "create_dtm"
    )


SKEW_CASES = [
    (first_to_n.plays_with_outcome, (PLAYS, "games"), analytics_sql.PLAYS_WITH_OUTCOME),
    (first_to_n.scoring_events, (PLAYS, "games"), analytics_sql.SCORING_EVENTS),
    (first_to_n.win_rates, (PLAYS, "games"), analytics_sql.FIRST_TO_N_WIN_RATE),
    (leads.lead_changes, (PLAYS, "games"), analytics_sql.LEAD_CHANGES_AND_COMEBACKS),
    (play_stats.shots_by_lead, (PLAYS, "games"), analytics_sql.SHOTS_BY_SCORE_STATE),
    (play_stats.penalty_kills, (PLAYS, "games"), analytics_sql.PENALTY_KILL_RATES),
    (play_stats.box_scores, (PLAYS,), analytics_sql.TEAM_BOX_SCORES),
    (players.directory, (ROSTER, "games"), loads_sql.PLAYER_DIRECTORY),
    (players.team_stints, (ROSTER, "games"), analytics_sql.PLAYER_TEAM_STINTS),
    (players.scoring_leaders, (PLAYS, "games", ROSTER), analytics_sql.SCORING_LEADERS),
    (teams.win_streaks, ("games",), analytics_sql.TEAM_WIN_STREAKS),
    (form.pregame_form, ("games",), analytics_sql.PREGAME_TEAM_FORM),
    (
        manpower.time_and_goals_by_strength,
        (PLAYS, "games"),
        analytics_sql.MANPOWER_TIME_AND_GOALS,
    ),
    (game_logs.game_logs, (PLAYS, ROSTER), loads_sql.PLAYER_GAME_LOGS),
    (scores.sequence_anomalies, (PLAYS,), quality_sql.SCORE_SEQUENCE_ANOMALIES),
    (scores.sessions, (PLAYS,), quality_sql.PLAY_SESSIONS),
    (latest_plays, (PLAYS,), loads_sql.DEDUPE_PLAYS),
]


@pytest.mark.parametrize(
    ("job", "tables", "sql"), SKEW_CASES, ids=[case[0].__name__ for case in SKEW_CASES]
)
def test_result_matches_sql_and_shuffles_are_balanced(
    large_cluster, skewed, job, tables, sql
):
    result = job(*read_tables(large_cluster, skewed, *tables))
    assert_matches_sql(result, sql, skewed)
    assert max_partition_fraction(result) < 0.2


def test_skew_metric_detects_unsalted_join_on_hot_key(large_cluster, skewed):
    plays_df, games_df = read_tables(large_cluster, skewed, PLAYS, "games")
    joined_df = plays_df.join(games_df, "game_id", "left_semi")
    joined_df.collect()
    assert max_partition_fraction(joined_df) > 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_cluster, how):
    key = expr("CASE id % 4 WHEN 0 THEN 10 WHEN 1 THEN 11 WHEN 2 THEN id END").alias(
        "key"
    )
    df = large_cluster.range(2000, numPartitions=9).select("id", key)
    lookup_df = large_cluster.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    salted_df = join_lookup(df, lookup_df, "key", how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert (salted_df.columns, collect_sorted_rows(salted_df)) == (
        unsalted_df.columns,
        collect_sorted_rows(unsalted_df),
    )


def test_struct_fields_are_accessible_after_salted_join(large_cluster):
    df = large_cluster.range(50).selectExpr("id % 5 AS key", "id")
    keys_df = materialize(large_cluster.range(5), "keys")
    lookup_df = keys_df.selectExpr(
        "id AS key", "struct(id a, -id b, id > 1 c, id unused) AS own"
    )
    joined_df = join_lookup(df, lookup_df, "key", "left").filter(
        "own.c AND id <=> own.a"
    )
    result = joined_df.select("own.b", struct("*").dropFields("own"))
    assert collect_sorted_rows(result) == [(-n, (n, n)) for n in (4, 3, 2)]


def test_salted_join_spreads_duplicates_from_one_file_across_partitions(
    large_cluster, tmp_path
):
    duplicates_df = large_cluster.range(50_000, numPartitions=1).selectExpr("1L AS id")
    duplicates_df.write.parquet(f"{tmp_path}/t")
    df = large_cluster.read.parquet(f"{tmp_path}/t")
    with settings(
        large_cluster, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_lookup(df, large_cluster.range(10), "id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 10_000


def test_salted_join_supports_files_without_row_index(large_cluster, tmp_path):
    large_cluster.range(5).write.json(f"{tmp_path}/t")
    df = large_cluster.read.json(f"{tmp_path}/t")
    assert collect_sorted_rows(join_lookup(df, large_cluster.range(3, 9), "id")) == [
        (3,),
        (4,),
    ]


def test_first_to_n_win_rate_scans_five_play_columns_once(spark, league):
    result = analytics.first_to_n_win_rate(spark, league)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(result)
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    [scan] = [line for line in plan.splitlines() if "play_by_play.parquet" in line]
    assert scan.partition("ReadSchema")[2].count(":bigint") == 5
    assert (
        "Or(IsNotNull(play_detail_home_score),IsNotNull(play_detail_away_score))"
        in scan
    )


def test_split_point_search_stays_in_one_codegen_stage(spark):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        plan = get_physical_plan(sequences.with_previous(df, ["key"], ["id"], ["id"]))
    search_nodes = [
        line for line in plan.splitlines() if "element_at" in line or "Join" in line
    ]
    assert len(search_nodes) > 10
    assert len({re.search(r"\*\((\d+)\)", line)[1] for line in search_nodes}) == 1
