"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every job reads the tables it needs with their declared schemas and returns
a lazy DataFrame; jobs that must persist something (a model, an exported
log, a stream checkpoint) write under a fresh folder inside the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.plans import features as feat
from formline.plans.models import FULL_SEARCH
from formline.session import run_dir
from formline.sources.tables import read_table, table_path


def _log(spark, data_dir):
    return read_table(spark, data_dir, "match_log")


def _aliases(spark, data_dir):
    return read_table(spark, data_dir, "team_aliases")


def _priors(spark, data_dir):
    return read_table(spark, data_dir, "prior_ranks")


FEATURE_RULES = 1
"""Raised when the rules of the feature table change, so that tables stored under older rules aren't used."""


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of these input files; the first job that needs it builds it."""
    from formline.sources.derived import derived_table

    build = lambda: feat.build_features(_log(spark, data_dir), _aliases(spark, data_dir), _priors(spark, data_dir))
    table = derived_table(spark, "features", f"{FEATURE_RULES}|{_data_key(spark, data_dir)}", build, "season")
    return table.select(*feat.FEATURE_COLUMNS)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table: one point-in-time row per paired home match, stored by season."""
    return features_of(spark, data_dir)


def form_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home side's recent form minus its opponent's, per home match."""
    return feat.form_differences(_log(spark, data_dir), _aliases(spark, data_dir))


# ---------------------------------------------------------------- match log views


def _current_clubs(spark, data_dir):
    return feat.current_club_rows(_log(spark, data_dir), _aliases(spark, data_dir))


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's mean over its previous five matches of the season, for eight measures."""
    from formline.functions.calendar import parse_date
    from formline.sources.schemas import MEASURES

    form = feat.team_form(_log(spark, data_dir), _aliases(spark, data_dir))
    return form.select("league", "season", "team", parse_date("date").alias("date"), *[f"{m}_form" for m in MEASURES])


def unbeaten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each club's unbeaten run ending just before each match of the season."""
    from formline.functions.calendar import parse_date
    from formline.operators.windows import unbeaten_streak

    cur = _current_clubs(spark, data_dir)
    return unbeaten_streak(cur).select("league", "season", "team", parse_date("date").alias("date"), "streak")


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each club was unbeaten in its previous match of the season, beside the current match."""
    from formline.functions.labels import unbeaten_flag
    from formline.operators.windows import previous_value as pv

    cur = _current_clubs(spark, data_dir).withColumn("unbeaten", unbeaten_flag("result"))
    return pv(cur, "unbeaten", "previous_unbeaten").select("league", "season", "team", "date", "unbeaten", "previous_unbeaten")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real league positions from match results, for leagues without stored standings pages."""
    from formline.plans.logbook import league_table as lt

    return lt(_current_clubs(spark, data_dir), _log(spark, data_dir))


def _all_clubs(spark, data_dir):
    from formline.operators.names import normalize_names

    log = _log(spark, data_dir).select("league", "season", "team")
    return normalize_names(log, _aliases(spark, data_dir), "team").distinct()


def season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's alphabetical (binary order) position in its league-season."""
    from formline.operators.windows import season_rank

    return season_rank(_all_clubs(spark, data_dir)).select("league", "season", "team", "rank")


def last_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's rank last season, -1 when promoted, supplied ranks in a league's first season."""
    from formline.operators.ranks import earliest_season, last_season_ranks as lsr

    firsts = earliest_season(_log(spark, data_dir))
    out = lsr(_all_clubs(spark, data_dir), firsts, _priors(spark, data_dir))
    return out.select("league", "season", "team", "last_rank")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of venue and opponent values in sorted order; missing is -1."""
    from formline.operators.codes import category_codes as cc

    return cc(_log(spark, data_dir), ["venue", "opponent"])


def earliest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """First season of each league in the log."""
    from formline.operators.ranks import earliest_season

    return earliest_season(_log(spark, data_dir)).select("league", F.col("first_season").cast("int"))


def first_match_per_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's first current match row of each season."""
    from formline.operators.current import current_rows
    from formline.operators.windows import first_per_key

    cur = current_rows(_log(spark, data_dir))
    first = first_per_key(cur, ["league", "season", "team"], "date")
    return first.select("league", "season", "team", "date", "opponent", "venue", "result")


def normalize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long club spellings of the log mapped to the short ones used for opponents."""
    from formline.operators.names import normalize_names

    teams = _log(spark, data_dir).select("league", "team").distinct()
    return normalize_names(teams, _aliases(spark, data_dir), "team", "club").select("league", "team", "club")


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names seen only as (aliased) team or only as opponent, per league."""
    from formline.operators.names import unmatched_names as un

    return un(_log(spark, data_dir), _aliases(spark, data_dir)).select("league", "name", "side")


def propose_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases for clubs whose spelling never meets their opponents' rows, found from the fixtures themselves."""
    from formline.operators.names import propose_aliases as pa

    return pa(_current_clubs(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo strength of both clubs before each match, carried across seasons."""
    from formline.plans.ratings import team_ratings as tr

    return tr(_current_clubs(spark, data_dir))


def round_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows and played rows per round, to spot incomplete rounds."""
    from formline.operators.codes import round_completeness as rc
    from formline.operators.current import current_rows

    return rc(current_rows(_log(spark, data_dir)))


def parse_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round number, date, kick-off hour and weekday code of each current row."""
    from formline.plans.logbook import parse_calendar as pc

    return pc(_log(spark, data_dir))


def order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows numbered in team, season and date order."""
    from formline.plans.logbook import order_matches as om

    return om(_log(spark, data_dir))


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrapes replaced by later ones, and current rows stored more than once."""
    from formline.operators.current import superseded_rows as sr

    return sr(_log(spark, data_dir))


def mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose other side is missing or disagrees on goals or expected goals."""
    from formline.operators.pairing import mirror_problems

    cur = _current_clubs(spark, data_dir).withColumnRenamed("team", "club").withColumnRenamed("raw_team", "team")
    return mirror_problems(cur)


def team_form_snapshot(spark: SparkSession, data_dir: str, season: int = 2025) -> DataFrame:
    """Current-season form table with each club's unbeaten run and next fixture."""
    from formline.plans.logbook import team_form_snapshot as tfs

    return tfs(_current_clubs(spark, data_dir), season)


def load_match_log(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every log row, typed, with the first rule it breaks; breaking rows are also written apart."""
    from formline.operators.quality import rule_violation

    checked = rule_violation(_log(spark, data_dir))
    out = checked.select(
        "league", "season", "team", "opponent", "match_date", "time", "comp", "round", "day", "venue", "result",
        "gf", "ga", "xg", "xga", "poss", "sh", "sot", "dist", "match_report", "scraped_at", "reason",
    )
    target = quarantine_dir or run_dir(spark, "match_log_quarantine")
    out.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(target)
    return out


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and median of expected goals, possession and shot distance per league-season."""
    from formline.operators.approx import approx_quantiles, unpivot
    from formline.operators.current import current_rows

    cur = current_rows(_log(spark, data_dir))
    long = unpivot(cur, ["league", "season"], ["xg", "poss", "dist"])
    return approx_quantiles(long, ["league", "season", "measure"], [0.1, 0.5, 0.9], with_count=True)


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct clubs per league."""
    from formline.operators.approx import approx_distinct
    from formline.operators.names import normalize_names

    clubs = normalize_names(_log(spark, data_dir).select("league", "team"), _aliases(spark, data_dir), "team")
    return approx_distinct(clubs, ["league"], "team", out="n_clubs")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate bin edges of the nine predictors every 5 percent."""
    from formline.operators.approx import approx_quantiles, unpivot

    long = unpivot(features_of(spark, data_dir), [], feat.PREDICTORS, name="predictor")
    qs = [round(0.05 * i, 2) for i in range(1, 20)]
    return approx_quantiles(long, ["predictor"], qs)


# ---------------------------------------------------------------- stored predictions and searches


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "match_scores")


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per stored model."""
    from formline.operators.metrics import accuracy

    return accuracy(_scores(spark, data_dir))


def precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the home-win prediction per stored model."""
    from formline.operators.metrics import precision

    return precision(_scores(spark, data_dir))


def confusion_matrix_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts per stored model, zero cells included."""
    from formline.operators.metrics import confusion_matrix

    return confusion_matrix(_scores(spark, data_dir))


def classification_report_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages, per stored model."""
    from formline.operators.metrics import classification_report

    return classification_report(_scores(spark, data_dir))


def settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with the results that reached the match log later."""
    from formline.plans.stored_scores import settle_predictions as sp

    return sp(_scores(spark, data_dir), _current_clubs(spark, data_dir))


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models pairwise, on the matches that both predicted."""
    from formline.plans.stored_scores import compare_models

    return compare_models(settle_predictions(spark, data_dir))


def _leaderboard(spark, data_dir):
    from formline.operators.search import cv_results

    return cv_results(read_table(spark, data_dir, "search_folds"))


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train and validation accuracy and rank of each search candidate."""
    return _leaderboard(spark, data_dir).select(
        "run_id", "candidate", "family", "n_estimators", "max_depth", "n_folds",
        "mean_train_score", "mean_test_score", "rank_test_score",
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best candidates of each search."""
    from formline.operators.search import top_candidates as tc

    return tc(_leaderboard(spark, data_dir)).select(
        "run_id", "pos", "candidate", "n_estimators", "max_depth", "mean_train_score", "mean_test_score", "rank_test_score"
    )


def search_overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train minus validation accuracy of each candidate."""
    from formline.operators.search import overfit_gap

    return overfit_gap(_leaderboard(spark, data_dir)).select("run_id", "candidate", "max_depth", "min_samples_leaf", "gap")


# ---------------------------------------------------------------- splits and resampling of feature rows

_SPLIT_COLS = ["league", "season", "date", "team", "target"]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority and minority class of the home-win label with their sizes."""
    from formline.operators.codes import class_extremes

    return class_extremes(features_of(spark, data_dir))


def cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date of round 19 of season 2025 (or of its last round, if lower)."""
    from formline.plans.splits import cutoff_date as cd

    return cd(features_of(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows before the cutoff date ('train') and after it ('test')."""
    from formline.plans.splits import time_split as ts

    return ts(features_of(spark, data_dir)).select(*_SPLIT_COLS, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 hold-out that keeps the label's class proportions (seed 42)."""
    from formline.operators.sampling import stratified_split as ss

    return ss(features_of(spark, data_dir), test=0.2, seed=42).select(*_SPLIT_COLS, "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable random 80/20 split without regard to class (seed 1)."""
    from formline.operators.sampling import random_split as rs

    return rs(features_of(spark, data_dir), train=0.8, seed=1).select(*_SPLIT_COLS, "split")


def downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority class cut to the minority's size without replacement (seed 1)."""
    from formline.operators.sampling import downsample as ds

    return ds(features_of(spark, data_dir), seed=1).select(*_SPLIT_COLS)


def upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minority class replaced by n_majority draws with replacement (seed 42), with draw counts."""
    from formline.operators.sampling import upsample as us

    return us(features_of(spark, data_dir).select(*_SPLIT_COLS), seed=42)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds keeping class proportions over the training part (seed 42)."""
    from formline.operators.sampling import stratified_folds as sf, stratified_split as ss

    train = ss(features_of(spark, data_dir), test=0.2, seed=42).filter(F.col("split") == "train")
    return sf(train, k=5, seed=42).select(*_SPLIT_COLS, "fold")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random permutation of the feature rows (seed 1)."""
    from formline.operators.sampling import shuffle_rows as sr

    return sr(features_of(spark, data_dir), seed=1).select("league", "season", "date", "team", "pos")


# ---------------------------------------------------------------- predictors and lookups


def assemble_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine predictors of each feature row as one array, beside the label."""
    vec = F.array(*[F.col(c).cast("double") for c in feat.PREDICTORS])
    return features_of(spark, data_dir).select(
        "league", "season", "date", "team", vec.alias("features"), F.col("target").alias("label")
    )


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "fixture_requests")


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine predictors of each requested fixture, or 'not_found'."""
    from formline.plans.serving import lookup_features as lf

    return lf(features_of(spark, data_dir), _requests(spark, data_dir))


# ---------------------------------------------------------------- stored pages


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "web_pages")


def latest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch of each address that later jobs parse: its latest good one."""
    from formline.sources.pages import latest_fetches

    return latest_fetches(_pages(spark, data_dir)).select("url", "page_id", "fetched_at")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every stored page, in document order."""
    from formline.sources.pages import links

    return links(_pages(spark, data_dir))


def standings_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club links of each standings page's first statistics table, in table order."""
    from formline.sources import pages as P

    pages = P.ok_pages(_pages(spark, data_dir)).filter(F.col("url").contains("/en/comps/"))
    return P.standings_team_links(pages).select("page_id", "pos", "href", "team", "team_url")


def first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """First shooting-log link and first previous-season link of each good page."""
    from formline.sources import pages as P

    return P.first_link(P.ok_pages(_pages(spark, data_dir)))


def _latest_facts(spark, data_dir):
    """Links and standings of each url's latest good fetch, read from the pages once."""
    from formline.session import stored
    from formline.sources.pages import latest_fetches, page_facts

    return latest_fetches(stored(page_facts(_pages(spark, data_dir)), "page_facts"))


def label_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season of each standings page, by previous-season hops from each league's newest page."""
    from formline.plans.ingest import label_seasons as ls

    return ls(_latest_facts(spark, data_dir)).select("league", "season", "url", "hops")


def standings_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """League-table position of each club per season, from the standings pages."""
    from formline.plans.ingest import label_seasons as ls, standings_positions as sp

    latest = _latest_facts(spark, data_dir)
    return sp(ls(latest), latest)


def extract_fixtures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each club page's Scores & Fixtures table, as text."""
    from formline.sources import pages as P

    club = P.club_pages(P.ok_pages(_pages(spark, data_dir)))
    return P.fixtures_table(P.fixtures_rows(club))


def extract_shooting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each shooting page's table, named by its lower header row."""
    from formline.sources import pages as P

    shoot = P.shooting_pages(P.ok_pages(_pages(spark, data_dir)))
    return P.shooting_table(P.shooting_rows(shoot))


def _parsed_pages(spark, data_dir):
    from formline.plans.ingest import ParsedPages

    return ParsedPages(_pages(spark, data_dir))


def join_played(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fixture rows matched to shooting rows on all twelve shared columns: played matches only.

    Club pages whose tables share other columns are written to ``out_dir`` as a report of layout changes.
    """
    from formline.plans.ingest import fixture_shooting_pairs, layout_changes, shared_columns as sc

    parsed = _parsed_pages(spark, data_dir)
    layout_changes(sc(parsed)).write.mode("errorifexists").parquet(out_dir or run_dir(spark, "layout_changes"))
    return fixture_shooting_pairs(parsed, played_only=True)


def join_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture rows left-joined to shooting rows on five columns, unplayed fixtures kept."""
    from formline.plans.ingest import fixture_shooting_pairs

    return fixture_shooting_pairs(_parsed_pages(spark, data_dir), played_only=False)


def shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that each club page's fixtures and shooting tables share: the join keys for played matches."""
    from formline.plans.ingest import shared_columns as sc

    return sc(_parsed_pages(spark, data_dir))


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club and shooting pages that are missing, broken or outdated, with the minute in which to fetch each."""
    from formline.plans.crawl import crawl_plan as cp

    return cp(_pages(spark, data_dir))


def _write_and_read(spark, df, path, partition_by=None):
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest_pages(spark: SparkSession, pages: DataFrame, out_dir: str):
    """Build the match log and its rejects from pages, write both under ``out_dir``, return them read back."""
    import os

    from formline.plans.ingest import PageIngest

    run = PageIngest(pages)
    log = _write_and_read(spark, run.match_log(), os.path.join(out_dir, "match_log"), "season")
    rejects = _write_and_read(spark, run.rejects(), os.path.join(out_dir, "rejects"))
    return log, rejects


def build_match_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match log rebuilt from stored pages, written as Parquet by season, rejects beside it."""

    log, _ = ingest_pages(spark, _pages(spark, data_dir), out_dir or run_dir(spark, "build_match_log"))
    return log.select(*_LOG_FROM_PAGES)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club-seasons that ingest skipped, with the first reason."""
    from formline.plans.ingest import PageIngest

    return PageIngest(_pages(spark, data_dir)).rejects()


_LOG_FROM_PAGES = [
    "league", "season", "team", "opponent", "date", "time", "comp", "round", "day", "venue", "result",
    "gf", "ga", "xg", "xga", "poss", "sh", "sot", "dist", "match_report",
]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each predictor per league and season beside those of the season before."""
    return feat.feature_drift(features_of(spark, data_dir), _log(spark, data_dir))


def search_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits per search and seconds per fit of each model family, from the log of model fits."""
    from formline.operators.search import search_cost

    return search_cost(spark.read.parquet(f"{data_dir}/search_fits.parquet"))


# ---------------------------------------------------------------- models

_SEARCHES: dict = {}


def _data_key(spark: SparkSession, data_dir: str) -> str:
    """Names the tables' present files, so that changed tables are noticed."""
    from formline.sources.derived import fingerprint

    return fingerprint(spark, [table_path(data_dir, name) for name in ("match_log", "team_aliases", "prior_ranks")])


def _search(spark, data_dir, family, budget):
    import os

    from formline.plans.training import Search, budget_key
    from formline.session import shared_dir

    name = budget_key(_data_key(spark, data_dir), family, budget)
    key = (spark.sparkContext.applicationId, name)
    if key not in _SEARCHES:
        log_path = os.path.join(shared_dir(spark), "formline", "search_fits")
        _SEARCHES[key] = Search(features_of(spark, data_dir), log_path, name, family, budget)
    return _SEARCHES[key]


def _store(spark):
    import os

    from formline.plans.training import ModelStore
    from formline.session import shared_dir

    return ModelStore(spark, os.path.join(shared_dir(spark), "formline", "models"))


def _tune(spark, data_dir, family, budget, out_dir=None):
    """Run (or reuse) a search, write its reports and save the best model in the store."""
    from formline.plans.training import budget_key

    search = _search(spark, data_dir, family, budget)
    if not getattr(search, "saved", None):
        search.write_reports(out_dir or run_dir(spark, f"tune_{family}"))
        key = budget_key(_data_key(spark, data_dir), family, budget)
        search.saved = _store(spark).save(search.model, f"tune_{family}", key, {"best": search.best})
    return search


def _shipped_model(spark, data_dir, budget):
    """The model saved by the forest search for these tables; runs the search when none is stored."""
    from pyspark.ml import PipelineModel

    from formline.plans.training import budget_key

    path = _store(spark).latest("tune_forest", budget_key(_data_key(spark, data_dir), "forest", budget))
    if path is None:
        path = _tune(spark, data_dir, "forest", budget).saved
    return PipelineModel.load(path)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untuned forest fitted before the cutoff date; home-win probability of every feature row."""
    from formline.plans.training import fit_and_score

    return fit_and_score(features_of(spark, data_dir))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted before the cutoff date; home-win probability of every feature row."""
    from formline.plans import models as M
    from formline.plans.training import fit_and_score

    return fit_and_score(features_of(spark, data_dir), M.boosted(M.DEFAULT_BOOSTED, seed=42))


def holdout_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untuned forest: trained before the round-19 cutoff, predictions after it."""
    from formline.plans.training import holdout_by_time as h

    pred, rep = h(features_of(spark, data_dir))
    _write_report(spark, rep, "holdout_by_time")
    return pred


def holdout_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untuned forest on a stratified 80 percent; predictions on the rest."""
    from formline.plans.training import holdout_stratified as h

    pred, rep = h(features_of(spark, data_dir))
    _write_report(spark, rep, "holdout_stratified")
    return pred


def holdout_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untuned forest on downsampled, balanced rows; predictions on the balanced test part."""
    from formline.plans.training import holdout_balanced as h

    pred, rep = h(features_of(spark, data_dir))
    _write_report(spark, rep, "holdout_balanced")
    return pred


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's matches predicted by a forest trained only on earlier seasons; a report per season is written."""
    from formline.plans.training import backtest_report, season_backtest as sb
    from formline.session import stored

    pred = stored(sb(features_of(spark, data_dir)), "season_backtest")
    _write_report(spark, backtest_report(pred), "season_backtest_report")
    return pred


def predictor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much accuracy the untuned forest loses without each of its nine predictors."""
    from formline.plans.training import predictor_importance as pi

    return pi(features_of(spark, data_dir))


def _write_report(spark, rep, name):

    rep.write.mode("errorifexists").parquet(run_dir(spark, name))


def random_search(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """Train and validation accuracy per (candidate, fold) of the randomized forest search."""
    s = _search(spark, data_dir, "forest", budget or FULL_SEARCH)
    return s.folds.select(
        "candidate", "fold", "n_estimators", "max_depth", "min_samples_split", "min_samples_leaf", "max_features",
        "train_score", "test_score",
    )


def best_model_refit(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """The search's best candidate refitted on the training part, with its scores; the model is saved."""
    s = _tune(spark, data_dir, "forest", budget or FULL_SEARCH)
    return s.best_row()


def _tuned_predictions(spark, data_dir, family, budget):
    return _tune(spark, data_dir, family, budget or FULL_SEARCH).predictions


def tune_forest(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """The shipped training job: stratified hold-out, forest search, reports, saved best model."""
    return _tuned_predictions(spark, data_dir, "forest", budget)


def tune_forest_upsampled(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """Forest search with the training part's minority class upsampled."""
    return _tuned_predictions(spark, data_dir, "forest_upsampled", budget)


def tune_forest_downsampled(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """Forest search with the training part's majority class downsampled."""
    return _tuned_predictions(spark, data_dir, "forest_downsampled", budget)


def tune_boosted(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """The search and reports with gradient-boosted trees."""
    return _tuned_predictions(spark, data_dir, "boosted", budget)


def score_matches(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """Hold-out matches scored by the saved model beside their actual result."""
    from formline.operators.sampling import stratified_split
    from formline.plans.training import predictions

    model = _shipped_model(spark, data_dir, budget or FULL_SEARCH)
    test = stratified_split(features_of(spark, data_dir), test=0.2, seed=42).filter(F.col("split") == "test")
    return predictions(model, test)


def model_round_trip(spark: SparkSession, data_dir: str, model_dir: str | None = None, budget=None) -> DataFrame:
    """The saved model written to ``model_dir``, loaded back, and both used to predict every feature row."""
    from pyspark.ml import PipelineModel

    from formline.plans.models import score

    model = _tune(spark, data_dir, "forest", budget or FULL_SEARCH).model
    path = model_dir or run_dir(spark, "model_round_trip")
    model.write().save(path)
    again = PipelineModel.load(path)
    rows = features_of(spark, data_dir)
    key = ["league", "season", "date", "team"]
    before = score(model, rows, keep=key).select(*key, F.col("predicted").alias("predicted_before"))
    after = score(again, rows, keep=key).select(*key, F.col("predicted").alias("predicted_after"))
    return before.join(after, key, "inner")


def predict_fixtures(spark: SparkSession, data_dir: str, out_dir: str | None = None, budget=None) -> DataFrame:
    """Win / Non-Win answers for each fixture request, or the not-found message; answers are written."""
    from formline.plans.models import assemble
    from formline.plans.serving import answer_requests, lookup_features as lf

    model = _shipped_model(spark, data_dir, budget or FULL_SEARCH)
    looked = lf(features_of(spark, data_dir), _requests(spark, data_dir))
    found = looked.filter(F.col("status") == "found")
    scored = model.stages[-1].transform(assemble(found)).select("request_id", "prediction")
    answered = answer_requests(looked.join(scored, ["request_id"], "left"))
    target = out_dir or run_dir(spark, "predict_fixtures")
    answered.write.mode("errorifexists").parquet(target)
    return spark.read.schema(answered.schema).parquet(target)


# ---------------------------------------------------------------- stored tables kept current


def export_match_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The match log written as Parquet by season and as CSV with a header; the Parquet copy read back."""
    import os

    from formline.sources.schemas import MATCH_LOG

    out = out_dir or run_dir(spark, "export_match_log")
    log = _log(spark, data_dir)
    log.write.mode("errorifexists").partitionBy("season").parquet(os.path.join(out, "parquet"))
    log.write.mode("errorifexists").option("header", True).csv(os.path.join(out, "csv"))
    back = spark.read.schema(MATCH_LOG).parquet(os.path.join(out, "parquet"))
    return back.select(*MATCH_LOG.fieldNames())


def upsert_match_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The log applied day by day to a stored table keyed by club and match; the final table."""
    from formline.plans.maintenance import upsert_batches

    return upsert_batches(spark, _log(spark, data_dir), root or run_dir(spark, "upsert_match_log")).read()


def refresh_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A stored feature table refreshed batch by batch; only affected league-seasons are rewritten."""
    from formline.plans.maintenance import refresh_features as rf

    table = rf(spark, _log(spark, data_dir), _aliases(spark, data_dir), _priors(spark, data_dir), root or run_dir(spark, "refresh_features"))
    return table.read().select(
        "league", "round", "season", "date", "team", "opponent", "sh_diff", "gf_diff",
        "unbeaten_streak_diff", "last_season_rank", "promoted_matchup", "target",
    )


def _log_from_pages(spark, data_dir, out_dir=None):

    log, _ = ingest_pages(spark, _pages(spark, data_dir), out_dir or run_dir(spark, "log_from_pages"))
    return log


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored match log and the log rebuilt from pages, stacked by column name."""
    cols = ["league", "season", "team", "opponent", "date", "result", "gf", "ga"]
    stored = _log(spark, data_dir).select(F.lit("log").alias("source"), *cols, "scraped_at")
    rebuilt = _log_from_pages(spark, data_dir).select(F.lit("pages").alias("source"), *cols)
    return stored.unionByName(rebuilt, allowMissingColumns=True)


def _page_features(spark, data_dir, ranks=None, out_dir=None):
    from formline.sources.schemas import MATCH_LOG

    log = _log_from_pages(spark, data_dir, out_dir).withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))
    log = log.select(*MATCH_LOG.fieldNames())
    return feat.build_features(log, _aliases(spark, data_dir), _priors(spark, data_dir), ranks=ranks)


def features_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job from stored pages to the feature table, for leagues known only as pages."""

    out = _page_features(spark, data_dir)
    target = out_dir or run_dir(spark, "features_from_pages")
    out.write.mode("errorifexists").partitionBy("season").parquet(target)
    back = spark.read.schema(out.schema).parquet(target)
    return back.select(
        "league", "round", "season", "date", "team", "opponent", "sh_diff", "gf_diff", "xg_diff",
        "unbeaten_streak_diff", "last_season_rank", "promoted_matchup", "target",
    )


def forecast_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job from stored pages to forecasts of the fixtures still to be played.

    The match log with its rejects, the feature table, the fitted model and the
    forecasts are written under ``out_dir``.
    """
    import os

    from formline.plans.training import forecast

    out = out_dir or run_dir(spark, "forecast_from_pages")
    features = _write_and_read(spark, _page_features(spark, data_dir, out_dir=out), os.path.join(out, "features"), "season")
    model, forecasts = forecast(features)
    model.write().save(os.path.join(out, "model"))
    columns = ["league", "season", "date", "team", "opponent", "round", "p_win", "outcome"]
    return _write_and_read(spark, forecasts.select(*columns), os.path.join(out, "forecasts"))


def features_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from pages with last season's rank taken as the league-table position."""
    from formline.plans.ingest import label_seasons as ls, standings_positions as sp

    latest = _latest_facts(spark, data_dir)
    positions = sp(ls(latest), latest).select("league", "season", "team", F.col("position").alias("rank"))
    out = _page_features(spark, data_dir, ranks=positions)
    return out.select("league", "season", "date", "team", "opponent", "last_season_rank", "promoted_matchup", "target")


# ---------------------------------------------------------------- streams


def stream_match_log_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The match log kept current from the scrape stream: latest scrape per club and match."""
    import os

    from formline.plans.maintenance import match_log_table
    from formline.streaming.jobs import read_stream, upsert_stream

    root = root or run_dir(spark, "stream_match_log_upsert")
    table = match_log_table(spark, os.path.join(root, "table"))
    upsert_stream(spark, read_stream(spark, data_dir, "match_log"), table, os.path.join(root, "checkpoint"))
    return table.read().select(
        "league", "season", "team", "date", "opponent", "result", "gf", "ga", "xg", "xga", "dist", "scraped_at"
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running accuracy of each stored model as scored matches arrive."""
    import os

    from pyspark.sql import types as T

    from formline.sources.versioned import VersionedTable
    from formline.streaming.jobs import append_stream, read_stream

    root = root or run_dir(spark, "stream_model_accuracy")
    scores = read_stream(spark, data_dir, "match_scores").filter(F.col("actual").isNotNull())
    right = F.sum((F.col("predicted") == F.col("actual")).cast("long")).alias("correct")
    counts = lambda batch: batch.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), right)
    schema = T.StructType([T.StructField("model_id", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("n", "correct", "batch_id")]])
    table = VersionedTable(spark, os.path.join(root, "table"), schema, ["model_id"], None, ["batch_id"])
    append_stream(scores, table, os.path.join(root, "checkpoint"), counts)
    total = table.read().groupBy("model_id").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
    return total.select("model_id", "n", (F.col("correct") / F.col("n")).alias("accuracy"))


def _lookup_stream(spark, data_dir):
    from formline.plans.serving import lookup_features as lf
    from formline.streaming.jobs import read_stream

    return lf(features_of(spark, data_dir), read_stream(spark, data_dir, "fixture_requests").select("request_id", "league", "season", "round", "team", "opponent"))


def stream_fixture_lookup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fixture requests answered as they arrive from the stored feature table, each exactly once."""
    import os

    from pyspark.sql import types as T

    from formline.plans.features import PREDICTORS
    from formline.sources.versioned import VersionedTable
    from formline.streaming.jobs import append_stream

    root = root or run_dir(spark, "stream_fixture_lookup")
    answers = _lookup_stream(spark, data_dir)
    schema = T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType())]
        + [T.StructField(c, T.IntegerType() if c in ("unbeaten_streak_diff", "last_season_rank", "promoted_matchup") else T.DoubleType()) for c in PREDICTORS]
        + [T.StructField("batch_id", T.LongType())]
    )
    table = VersionedTable(spark, os.path.join(root, "table"), schema, ["request_id"], None, ["batch_id"])
    append_stream(answers, table, os.path.join(root, "checkpoint"))
    return table.read().select("request_id", "status", "sot_diff", "gf_diff", "last_season_rank", "promoted_matchup")


def stream_request_status_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count of fixture requests per league and lookup status."""
    import os

    from pyspark.sql import types as T

    from formline.sources.versioned import VersionedTable
    from formline.streaming.jobs import append_stream, read_stream

    root = root or run_dir(spark, "stream_request_status_counts")
    reqs = read_stream(spark, data_dir, "fixture_requests").select("request_id", "league", "season", "round", "team", "opponent")
    status = _status_stream(spark, data_dir, reqs)
    counts = lambda batch: batch.groupBy("league", "status").agg(F.count(F.lit(1)).alias("n"))
    fields = {"league": T.LongType(), "status": T.StringType(), "n": T.LongType(), "batch_id": T.LongType()}
    schema = T.StructType([T.StructField(c, t) for c, t in fields.items()])
    table = VersionedTable(spark, os.path.join(root, "table"), schema, ["league", "status"], None, ["batch_id"])
    append_stream(status, table, os.path.join(root, "checkpoint"), counts)
    return table.read().groupBy("league", "status").agg(F.sum("n").alias("n"))


def _status_stream(spark, data_dir, reqs):
    from formline.operators.windows import first_per_key
    from formline.plans.serving import LOOKUP_KEY

    keys = first_per_key(features_of(spark, data_dir).select(*LOOKUP_KEY, "date"), LOOKUP_KEY, "date").select(*LOOKUP_KEY, F.lit(True).alias("_found"))
    j = reqs.join(keys, LOOKUP_KEY, "left")
    return j.select("league", F.when(F.col("_found"), "found").otherwise("not_found").alias("status"))


def stream_team_form(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each club's five-match form kept current in per-club-season state as rows stream in."""
    from formline.functions.calendar import parse_date
    from formline.streaming.jobs import read_stream, team_form_stream

    root = root or run_dir(spark, "stream_team_form")
    table = team_form_stream(spark, read_stream(spark, data_dir, "match_log"), _aliases(spark, data_dir), root)
    return table.read().select(
        "league", "season", "team", parse_date("date").alias("date"), "gf_form", "ga_form", "xg_form", "xga_form"
    )


def stream_page_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pages parsed as they arrive; the match log built from the current good fetches kept current."""
    import os

    from formline.plans.ingest import KeptPages, PageIngest
    from formline.sources.versioned import VersionedTable
    from formline.streaming.jobs import read_stream, run_to_end

    root = root or run_dir(spark, "stream_page_ingest")
    pages = KeptPages(spark, os.path.join(root, "pages"))
    log = VersionedTable(spark, os.path.join(root, "log"), PageIngest.log_schema(), ["league", "season", "team", "date"], None, [])
    rejects = VersionedTable(spark, os.path.join(root, "rejects"), PageIngest.rejects_schema(), ["league", "season", "team_url"], None, [])

    def apply(batch, epoch):
        if log.committed(epoch):
            return
        pages.add(batch, epoch)
        run = PageIngest(pages)
        rejects.replace_partitions(run.rejects(), epoch)
        log.replace_partitions(run.match_log(), epoch)

    run_to_end(read_stream(spark, data_dir, "web_pages").writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))
    return log.read().select(
        "league", "season", "team", "date", "opponent", "venue", "result", "gf", "ga", "sh", "sot", "dist"
    )
