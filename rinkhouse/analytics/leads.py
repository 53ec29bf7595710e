"""In-game lead changes and game outcomes by lead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from rinkhouse.analytics.first_to_n import outcomes
from rinkhouse.functions.conditions import all_not_null
from rinkhouse.functions.ordering import nulls_last_key
from rinkhouse.operators.sequences import with_previous
from rinkhouse.schemas import (
    AWAY_SCORE,
    FINISHED_STATE_ID,
    HOME_SCORE,
    PLAY_KEY_COLUMNS,
    PLAY_ORDER_COLUMNS,
    SCORES,
)


def get_final_outcomes(games: DataFrame) -> DataFrame:
    """Return the `outcomes` of finished games that have both final scores."""
    is_final = (col("game_state_id") == FINISHED_STATE_ID) & all_not_null(
        "home_score", "visiting_score"
    )
    return outcomes(games.filter(is_final))


def compute_results_by_period_lead(
    plays: DataFrame, games: DataFrame, periods: Sequence[int] = (1, 2)
) -> DataFrame:
    """Aggregate the outcomes of finished games that have plays by home lead after each period."""
    sort_key = nulls_last_key(*PLAY_ORDER_COLUMNS, *SCORES)
    last_rows = (
        F.max(when(col("play_period_num") <= period, sort_key)) for period in periods
    )
    leads = (
        plays.filter(all_not_null(*SCORES) & (col("play_period_num") <= max(periods)))
        .groupBy("game_id")
        .agg(
            array(*(row[HOME_SCORE] - row[AWAY_SCORE] for row in last_rows)).alias(
                "leads"
            )
        )
    )
    home_lead = coalesce(get("leads", "index"), lit(0))
    return (
        get_final_outcomes(games)
        .join(plays.select("game_id").distinct(), "game_id")
        .join(leads, "game_id", "left")
        .select("*", posexplode(lit(list(periods))).alias("index", "after_period"))
        .groupBy("after_period", home_lead.alias("home_lead"))
        .agg(
            count("*").alias("game_count"),
            F.sum("home_win").alias("home_wins"),
            F.sum("visiting_win").alias("visiting_wins"),
            count_if(col("home_win") == col("visiting_win")).alias("tied_games"),
            avg("home_win").alias("home_win_rate"),
        )
    )


def lead_changes(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return each game's lead change count, largest leads and the deficit its winner overcame."""
    home_lead = col(HOME_SCORE) - col(AWAY_SCORE)
    scores = (
        plays.filter(all_not_null("game_id", *SCORES))
        .select(*PLAY_KEY_COLUMNS, *SCORES)
        .distinct()
        .withColumns({"is_level": home_lead == 0, "home_leads": home_lead > 0})
    )
    # Tied rows get their own partition so that each lead is compared with the previous lead.
    transitions = with_previous(
        scores, ["game_id", "is_level"], [*PLAY_ORDER_COLUMNS, *SCORES], ["home_leads"]
    )
    summaries = transitions.groupBy("game_id").agg(
        count_if(col("home_leads") != col("previous_home_leads")).alias("lead_changes"),
        greatest(F.max(home_lead), lit(0)).alias("largest_home_lead"),
        greatest(-F.min(home_lead), lit(0)).alias("largest_visiting_lead"),
    )
    home_won = col("home_win") == 1
    visiting_won = col("visiting_win") == 1
    deficit_overcome = when(home_won, col("largest_visiting_lead")).when(
        visiting_won, col("largest_home_lead")
    )
    return summaries.join(outcomes(games), "game_id").select(
        *summaries.columns,
        when(home_won, "home").when(visiting_won, "visiting").alias("winner"),
        deficit_overcome.alias("deficit_overcome"),
    )
