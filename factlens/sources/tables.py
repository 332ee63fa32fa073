"""Declared schemas of the raw input tables and a loader that applies them.

Reading with a declared schema (instead of inference) fixes column types
for every job and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factlens.session import table_path

_BATTING = ("at_bats bigint, runs bigint, hits bigint, second_base_hits bigint, "
            "third_base_hits bigint, homeruns bigint, runs_batted_in bigint, batter_walks bigint, "
            "batter_strikeouts bigint, stolen_bases bigint, plate_appearances bigint, batting_avg double")
_PITCHING = ("innings_pitched double, earned_runs bigint, pitcher_strikeouts bigint, pitcher_walks bigint, "
             "hits_allowed bigint, pitches_thrown bigint, wins bigint, losses bigint, saves bigint")
_FIELDING = "put_outs bigint, assists bigint, errors bigint"

SCHEMAS: dict[str, str] = {
    "teams": "id bigint, city string, team_name string, abbreviation string, league string",
    "players": ("id bigint, first_name string, last_name string, team_id bigint, position string, "
                "jersey_number int, birth_date date"),
    "games": ("id bigint, season string, game_date date, start_time timestamp, home_team_id bigint, "
              "away_team_id bigint, matchname string, played_status string, venue string"),
    "gamelogs": ("feed_object string, season string, day date, last_updated_on string, "
                 "game struct<id:bigint, start_time:timestamp, away_team_abbreviation:string, "
                 "home_team_abbreviation:string>, "
                 "team struct<id:bigint, abbreviation:string>, "
                 "player struct<id:bigint, first_name:string, last_name:string, position:string, "
                 "jersey_number:int>, "
                 f"stats struct<batting:struct<{_BATTING.replace(' bigint', ':bigint').replace(' double', ':double')}>, "
                 f"pitching:struct<{_PITCHING.replace(' bigint', ':bigint').replace(' double', ':double')}>, "
                 f"fielding:struct<{_FIELDING.replace(' bigint', ':bigint')}>>"),
    "plays": ("game_id bigint, season string, start_time timestamp, last_updated_on string, "
              "at_bats array<struct<inning:int, inning_half:string, batting_team:string, "
              "at_bat_play:array<string>>>"),
    "symbols": "code string, exchange string, name string, type string",
    "companies": ("symbol string, exchange string, name string, sector string, industry string, "
                  "is_dji boolean, is_snp boolean, market_cap_mln double, pe_ratio double, "
                  "week52_low double, week52_high double, trend_value double"),
    "bars": ("symbol string, exchange string, bar_date date, open double, high double, low double, "
             "close double, adjusted_close double, volume bigint"),
    "news": ("symbol string, fetch_id bigint, position int, title string, news_url string, text string, "
             "source_name string, topics array<string>, sentiment string, published string, "
             "fetched_at timestamp"),
    "trend_points": ("item string, point_date date, trend int, category_id int, category_name string, "
                     "sample_date date"),
    "titles": ("tconst string, title_type string, primary_title string, start_year int, genres string, "
               "num_votes bigint, average_rating double, runtime_minutes int"),
    "question_defs": ("question_code string, domain string, stat_name string, stat_object string, "
                      "stat_timeframes string, season_codes string, rolling_days string, doit string, "
                      "question2objects string, value1_template string, value2_template string, "
                      "sentence_regarding_list string, question_description string"),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).bars``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
