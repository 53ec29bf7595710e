"""Analytics reports on games, teams and players."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.analytics import (
    first_to_n,
    form,
    leads,
    manpower,
    models,
    networks,
    play_stats,
    players,
    sketches,
    teams,
)
from rinkhouse.schemas import SHOT_COUNT_COLUMNS
from rinkhouse.warehouse import read_tables

PLAYS, ROSTER = "play_by_play", "game_roster"


def plays_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every play that has a running score, along with the game's winner."""
    return first_to_n.plays_with_outcome(*read_tables(spark, data_dir, PLAYS, "games"))


def scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring play's side and goal number, and whether that side reached it first and won."""
    return first_to_n.scoring_events(*read_tables(spark, data_dir, PLAYS, "games"))


def first_to_n_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the first side to reach N goals."""
    return first_to_n.win_rates(*read_tables(spark, data_dir, PLAYS, "games"))


def first_to_n_shots_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the first side to reach N shots on goal."""
    rates_df = first_to_n.win_rates(
        *read_tables(spark, data_dir, PLAYS, "games"), SHOT_COUNT_COLUMNS
    )
    return rates_df.withColumnRenamed("scored_point", "shot_number")


def first_to_n_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-to-N win rates by season and game type, with subtotals and a grand total."""
    return first_to_n.compute_win_rates_by_season(
        *read_tables(spark, data_dir, PLAYS, "games")
    )


def first_to_n_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's first-to-N win rates at home and away."""
    return first_to_n.compute_win_rates_by_team(
        *read_tables(spark, data_dir, PLAYS, "games", "teams")
    )


def first_to_n_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each first-to-N win rate."""
    return first_to_n.compute_win_rate_standard_errors(
        *read_tables(spark, data_dir, PLAYS, "games")
    )


def win_rate_by_period_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game outcomes by the home side's lead after the first and second periods."""
    return leads.compute_results_by_period_lead(
        *read_tables(spark, data_dir, PLAYS, "games")
    )


def lead_changes_and_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's lead changes, largest leads and the deficit that the winner overcame."""
    return leads.lead_changes(*read_tables(spark, data_dir, PLAYS, "games"))


def shots_by_score_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's shooting statistics when leading, tied and trailing."""
    return play_stats.shots_by_lead(*read_tables(spark, data_dir, PLAYS, "games"))


def penalty_kill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's penalty kill rate on two-minute minor penalties, by season."""
    return play_stats.penalty_kills(*read_tables(spark, data_dir, PLAYS, "games"))


def manpower_time_and_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's time played and goals per hour at every skater strength, by season."""
    return manpower.time_and_goals_by_strength(
        *read_tables(spark, data_dir, PLAYS, "games")
    )


def team_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one box score per game and team."""
    return play_stats.box_scores(*read_tables(spark, data_dir, PLAYS))


def shot_location_grid(
    spark: SparkSession, data_dir: str, cell_size: int = 5
) -> DataFrame:
    """Bin unblocked shots by location and compute the scoring rate of each grid cell."""
    return play_stats.compute_shot_grid(*read_tables(spark, data_dir, PLAYS), cell_size)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regular-season standings using each season's overtime rule."""
    return teams.compute_standings(*read_tables(spark, data_dir, "games", "seasons"))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest win streak per season."""
    return teams.win_streaks(*read_tables(spark, data_dir, "games"))


def pregame_team_form(
    spark: SparkSession, data_dir: str, recent_games: int = form.RECENT_GAMES
) -> DataFrame:
    """Compute both teams' recent results and rest time before each played or scheduled game."""
    return form.pregame_form(*read_tables(spark, data_dir, "games"), recent_games)


def franchise_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time head-to-head franchise records, across relocations and name changes."""
    return teams.compute_head_to_head(*read_tables(spark, data_dir, "games", "teams"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's strength per season, adjusted for opponent strength."""
    return teams.compute_strength_ratings(*read_tables(spark, data_dir, "games"))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team stints, which show their transfer history."""
    return players.team_stints(*read_tables(spark, data_dir, ROSTER, "games"))


def scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten point scorers of each regular season."""
    return players.scoring_leaders(
        *read_tables(spark, data_dir, PLAYS, "games", ROSTER)
    )


def goalie_save_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank goalies who meet the minimum game count by save rate in each regular season."""
    return players.rank_save_leaders(
        *read_tables(spark, data_dir, PLAYS, "games", "seasons")
    )


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playmakers by PageRank in the assist network."""
    return networks.compute_assist_pagerank(*read_tables(spark, data_dir, PLAYS))


def teammate_separation(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Compute teammate-graph distances from ``origin``, by default the player with the most games."""
    return networks.compute_teammate_distances(
        *read_tables(spark, data_dir, ROSTER), origin
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rostered players per team and season, per season and overall."""
    return sketches.estimate_distinct_players(
        *read_tables(spark, data_dir, ROSTER, "games")
    )


def approx_goal_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time of a game's first, second and later goals."""
    return sketches.estimate_goal_time_quantiles(*read_tables(spark, data_dir, PLAYS))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a home win probability model on score and game clock, then predict on held-out games."""
    return models.predict_win_probabilities(
        *read_tables(spark, data_dir, PLAYS, "games")
    )


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an expected goals model on shot location and type, then predict on held-out games."""
    return models.predict_goal_probabilities(*read_tables(spark, data_dir, PLAYS))


def player_style_clusters(
    spark: SparkSession, data_dir: str, min_actions: int = 5
) -> DataFrame:
    """Cluster players into four styles by their mix of shots, hits, faceoff wins and penalties."""
    return models.cluster_playing_styles(
        *read_tables(spark, data_dir, PLAYS), min_actions
    )
