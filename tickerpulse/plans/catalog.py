"""Named queries: each takes (spark, folder of tables) and returns a DataFrame.

A folder holds one Parquet table per name (articles, lexicon, ticker_aliases,
price_bars, feed_payloads, csv_rows, predict_requests). Jobs that write
(ingestion, scoring, labelling, training, forecasting) put their output in a
new run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import articles as art
from tickerpulse.operators import keywords as kw
from tickerpulse.operators import prices as px
from tickerpulse.operators import reports as rp
from tickerpulse.operators.risk import risk_keywords as _risk_keywords
from tickerpulse.operators.sectors import detect_sector as _detect_sector
from tickerpulse.operators.sentiment import sentiment_scores as _sentiment_scores
from tickerpulse.operators.tickers import match_ticker as _match_ticker
from tickerpulse.plans.context import NewsTables
from tickerpulse.sources import prices as price_src


def _t(spark: SparkSession, folder: str) -> NewsTables:
    return NewsTables.of(spark, folder)


# -- text scoring ---------------------------------------------------------------------------

def sentiment_scores(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _sentiment_scores(t.articles, t.lexicon)


def detect_sector(spark, folder) -> DataFrame:
    return _detect_sector(_t(spark, folder).articles)


def risk_keywords(spark, folder) -> DataFrame:
    return _risk_keywords(_t(spark, folder).articles)


def risk_scores(spark, folder) -> DataFrame:
    return _t(spark, folder).scored().select(
        "article_id", "sector", "sentiment_risk", "keyword_risk", "risk_score", "risk_label")


def score_articles(spark, folder) -> DataFrame:
    return _t(spark, folder).scored()


def clean_text(spark, folder) -> DataFrame:
    return art.clean_summaries(_t(spark, folder).articles)


def tfidf_vocabulary(spark, folder) -> DataFrame:
    return kw.tfidf_vocabulary(_t(spark, folder).articles)


def tfidf_weights(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return kw.tfidf_weights(t.articles, model=t.keyword_model)


def top_keywords(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return kw.top_keywords(t.articles, model=t.keyword_model)


def source_keywords(spark, folder) -> DataFrame:
    """Keywords that set an article apart within its own wire."""
    from tickerpulse.operators.corpus_keywords import corpus_keywords, fit_vocabularies
    from tickerpulse.session import new_run_dir
    articles, path = _t(spark, folder).articles, new_run_dir(spark, "source-vocabularies")
    fit_vocabularies(articles).write.parquet(path)
    return corpus_keywords(articles, spark.read.parquet(path))


def fallback_keywords(spark, folder) -> DataFrame:
    return kw.fallback_keywords(_t(spark, folder).table("predict_requests"))


# -- store rules ----------------------------------------------------------------------------

def recent_only(spark, folder) -> DataFrame:
    return art.recent_only(_t(spark, folder).articles)


def unprocessed_articles(spark, folder) -> DataFrame:
    return art.unprocessed_articles(_t(spark, folder).articles)


def validate_articles(spark, folder) -> DataFrame:
    return art.validate_requests(_t(spark, folder).table("predict_requests"))


# -- prices ---------------------------------------------------------------------------------

def scan_prices(spark, folder) -> DataFrame:
    return price_src.scan_prices(_t(spark, folder).table("price_bars"))


def forward_fill(spark, folder) -> DataFrame:
    return price_src.forward_fill(_t(spark, folder).table("price_bars"))


def match_ticker(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _match_ticker(t.articles, t.table("ticker_aliases"))


def whole_word_links(spark, folder) -> DataFrame:
    """Sectors and tickers when names count only as whole words, and where that changes the answer."""
    from tickerpulse.operators.tickers import whole_word_links as _links
    t = _t(spark, folder)
    return _links(t.articles, t.table("ticker_aliases"))


def _pairs(t: NewsTables) -> DataFrame:
    return px.article_pairs(t.linked_pairs_source())


def price_before(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return px.price_before(_pairs(t), t.closes())


def price_after(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return px.price_after(_pairs(t), t.closes())


def price_movement(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return px.price_movement(_pairs(t), t.closes())


# -- reports --------------------------------------------------------------------------------

def price_kpis(spark, folder) -> DataFrame:
    return rp.price_kpis(_t(spark, folder).enriched())


def top_tickers(spark, folder) -> DataFrame:
    return rp.top_tickers(_t(spark, folder).enriched())


def labelled_articles(spark, folder) -> DataFrame:
    return rp.labelled_articles(_t(spark, folder).enriched())


def ticker_daily_signals(spark, folder) -> DataFrame:
    return rp.daily_series(_t(spark, folder).scored_linked(), keys=("ticker",))


def counts_by_source(spark, folder) -> DataFrame:
    return rp.counts_by_source(_t(spark, folder).articles)


def collection_stats(spark, folder) -> DataFrame:
    return rp.collection_stats(_t(spark, folder).scored(keep=("processed",)))


def label_distribution(spark, folder) -> DataFrame:
    return rp.label_distribution(_t(spark, folder).enriched())


def overview_kpis(spark, folder) -> DataFrame:
    return rp.overview_kpis(_t(spark, folder).scored())


def daily_series(spark, folder) -> DataFrame:
    return rp.daily_series(_t(spark, folder).scored())


def sector_daily_signals(spark, folder) -> DataFrame:
    return rp.daily_series(_t(spark, folder).scored(), keys=("sector",))


def sentiment_by_movement(spark, folder) -> DataFrame:
    return rp.sentiment_by_movement(_t(spark, folder).enriched())


def sentiment_quartiles_approx(spark, folder) -> DataFrame:
    return rp.sentiment_quartiles_approx(_t(spark, folder).scored())


def monthly_sentiment_quartiles(spark, folder) -> DataFrame:
    """Quartiles over whole months, answered from stored daily summaries."""
    from tickerpulse.session import new_run_dir
    path = new_run_dir(spark, "sentiment-summaries")
    rp.sentiment_summaries(_t(spark, folder).scored()).write.parquet(path)
    return rp.monthly_sentiment_quartiles(spark.read.parquet(path))


def filter_options(spark, folder) -> DataFrame:
    return rp.filter_options(_t(spark, folder).scored())


def explore_articles(spark, folder) -> DataFrame:
    return rp.explore_articles(_t(spark, folder).scored())


# -- ingestion ------------------------------------------------------------------------------

NEW_ARTICLE_COLUMNS = ("article_id", "title", "summary", "source", "link", "published",
                       "ingested_at", "processed", "sentiment", "keywords", "tags")

def _store(t: NewsTables, name: str):
    from tickerpulse.plans.store import ArticleStore
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.tables import table_path
    return ArticleStore(t.spark, new_run_dir(t.spark, name), base=table_path(t.folder, "articles"))


def feed_items(spark, folder) -> DataFrame:
    from tickerpulse.sources.feeds import feed_items as _feed_items
    return _feed_items(_t(spark, folder).table("feed_payloads"))


def feed_health(spark, folder) -> DataFrame:
    """Which feeds need attention: broken and empty payloads, last good fetch, newest entry."""
    from tickerpulse.sources.feed_health import feed_health as _health
    return _health(_t(spark, folder).table("feed_payloads"))


def parse_published(spark, folder) -> DataFrame:
    from tickerpulse.sources.csv_rows import parse_published as _parse
    return _parse(_t(spark, folder).table("csv_rows"))


def csv_articles(spark, folder) -> DataFrame:
    from tickerpulse.sources.csv_rows import csv_articles as _csv
    return _csv(_t(spark, folder).table("csv_rows"))


def append_new_articles(spark, folder) -> DataFrame:
    from tickerpulse.operators.ingest import append_new_articles as _append
    from tickerpulse.sources.feeds import feed_items as _feed_items
    t = _t(spark, folder)
    return _append(_feed_items(t.table("feed_payloads")), t.articles).select(*NEW_ARTICLE_COLUMNS)


def ingest_report(spark, folder) -> DataFrame:
    from tickerpulse.operators.ingest import append_new_articles as _append
    from tickerpulse.operators.ingest import classify_entries, ingest_report as _report
    from tickerpulse.sources.feeds import feed_items as _feed_items
    t = _t(spark, folder)
    items = _feed_items(t.table("feed_payloads"))
    return _report(classify_entries(items), _append(items, t.articles))


def ingest_feeds(spark, folder) -> DataFrame:
    from tickerpulse.plans.ingest import ingest_feeds as _job
    t = _t(spark, folder)
    return _job(t.table("feed_payloads"), _store(t, "feed-store")).appended \
        .select(*NEW_ARTICLE_COLUMNS)


def ingest_csv(spark, folder) -> DataFrame:
    from tickerpulse.plans.ingest import ingest_csv as _job
    t = _t(spark, folder)
    return _job(t.table("csv_rows"), _store(t, "csv-store")).appended.select(*NEW_ARTICLE_COLUMNS)


def stream_ingest_feeds(spark, folder) -> DataFrame:
    from tickerpulse.sources.tables import table_path
    from tickerpulse.streaming.ingest import run_feed_stream
    t = _t(spark, folder)
    store = _store(t, "feed-stream-store")
    return run_feed_stream(spark, table_path(folder, "feed_payloads"), store,
                           f"{store.root}/checkpoint").select(*NEW_ARTICLE_COLUMNS)


# -- features, models and evaluation --------------------------------------------------------

def stream_ingest_csv(spark, folder) -> DataFrame:
    """CSV export rows as a stream: each (source, title) is stored once."""
    from tickerpulse.sources.tables import table_path
    from tickerpulse.streaming.ingest import run_csv_stream
    store = _store(_t(spark, folder), "csv-stream-store")
    return run_csv_stream(spark, table_path(folder, "csv_rows"), store,
                          f"{store.root}/checkpoint").select(*NEW_ARTICLE_COLUMNS)


def deduplicate_store(spark, folder) -> DataFrame:
    """The stored articles without repeats of a (source, title); the repeats go to a table of their own."""
    from tickerpulse.plans.store import deduplicate_articles
    from tickerpulse.session import new_run_dir
    root = new_run_dir(spark, "deduplicated-store")
    return deduplicate_articles(_t(spark, folder).articles, f"{root}/articles", f"{root}/copies")


def _training_data(t: NewsTables):
    from tickerpulse.plans.training import training_frame
    return training_frame(t.scored()).drop("enough")


def prepare_training_rows(spark, folder) -> DataFrame:
    from tickerpulse.operators.features import prepare_training_rows as _prep
    return _prep(_t(spark, folder).scored())


def build_features(spark, folder) -> DataFrame:
    from tickerpulse.operators.features import build_features as _bf
    return _bf(_t(spark, folder).scored())


def encode_labels(spark, folder) -> DataFrame:
    from tickerpulse.operators.features import encode_labels as _enc
    return _enc(_t(spark, folder).enriched())


def holdout_split(spark, folder) -> DataFrame:
    from tickerpulse.operators.features import holdout_split as _split
    from tickerpulse.operators.features import prepare_training_rows as _prep
    return _split(_prep(_t(spark, folder).scored()).select("article_id")) \
        .select("article_id", "is_test")


def _model_predictions(spark, folder, kind: str, target: str = "risk_label") -> DataFrame:
    from tickerpulse.operators.features import holdout_split as _split
    from tickerpulse.operators.models import fit_classifier, predictions
    data = _training_data(_t(spark, folder)).persist()
    split = _split(data)
    model = fit_classifier(kind, split.where(~F.col("is_test")), target)
    return predictions(model, split.where(F.col("is_test")), target)


def logistic_model(spark, folder) -> DataFrame:
    return _model_predictions(spark, folder, "logistic")


def forest_model(spark, folder) -> DataFrame:
    return _model_predictions(spark, folder, "forest")


def boosted_model(spark, folder) -> DataFrame:
    return _model_predictions(spark, folder, "boosted")


#: The sentiment share that speaks for each price movement.
SENTIMENT_SCORES = {"bullish": "sentiment_positive", "bearish": "sentiment_negative", "neutral": "sentiment_neutral"}


def _rule_predictions(t: NewsTables) -> DataFrame:
    enriched = t.enriched().where(F.col("price_label").isNotNull())
    rule = (F.when(F.col("sentiment_label") == "positive", "bullish")
            .when(F.col("sentiment_label") == "negative", "bearish").otherwise("neutral"))
    return enriched.withColumn("prediction", rule)


def classification_metrics(spark, folder) -> DataFrame:
    from tickerpulse.operators.metrics import classification_report
    return classification_report(_rule_predictions(_t(spark, folder)), "price_label", "prediction")


def roc_auc_ovr(spark, folder) -> DataFrame:
    from tickerpulse.operators.metrics import roc_auc_ovr as _auc
    enriched = _t(spark, folder).enriched().where(F.col("price_label").isNotNull())
    return _auc(enriched, "price_label", SENTIMENT_SCORES)


def select_best_model(spark, folder) -> DataFrame:
    from tickerpulse.plans.training import select_best_model as _select
    from tickerpulse.session import new_run_dir
    t = _t(spark, folder)
    board = _select(_training_data(t), "risk_label", model_dir(spark))
    report = new_run_dir(spark, "reports/leaderboard")
    board.coalesce(1).write.json(report)
    return spark.read.schema(board.schema).json(report)


def cross_validate(spark, folder) -> DataFrame:
    from tickerpulse.plans.training import cross_validate as _cv
    return _cv(_training_data(_t(spark, folder)), "risk_label")


def model_dir(spark) -> str:
    """Where the named training queries keep their best models, for later sessions too."""
    from tickerpulse.session import lasting_dir
    return lasting_dir(spark, "models")


def train_text_classifiers(spark, folder) -> DataFrame:
    from tickerpulse.plans.training import train_text_classifiers as _job
    from tickerpulse.session import new_run_dir
    t = _t(spark, folder)
    return _job(t.scored(), model_dir(spark), new_run_dir(spark, "reports/text_leaderboard"))


def train_price_classifier(spark, folder) -> DataFrame:
    from tickerpulse.plans.training import train_price_classifier as _job
    from tickerpulse.session import new_run_dir
    t = _t(spark, folder)
    enriched_dir = new_run_dir(spark, "enriched")
    t.enriched().write.parquet(enriched_dir)
    enriched = spark.read.parquet(enriched_dir)
    return _job(enriched, model_dir(spark), new_run_dir(spark, "reports/price_leaderboard"))


def evaluation_report(spark, folder) -> DataFrame:
    """Every classifier's confusion matrix and class figures, for the three targets."""
    from tickerpulse.plans import training
    from tickerpulse.session import new_run_dir
    t, root = _t(spark, folder), new_run_dir(spark, "reports/evaluation-report")
    t.enriched().write.parquet(f"{root}/enriched")
    enriched = spark.read.parquet(f"{root}/enriched")
    frames = training.text_training_frames(enriched) | training.price_training_frames(enriched)
    return training.evaluate_models(frames, model_dir(spark), f"{root}/report")


def predict_price_moves(spark, folder) -> DataFrame:
    """The likely move of every article without a price label, by the best saved model; trains one if there is none."""
    from tickerpulse.operators.models import Classifier
    from tickerpulse.plans.training import predict_price_moves as _predict
    from tickerpulse.session import new_run_dir
    path, saved = new_run_dir(spark, "price-predictions"), f"{model_dir(spark)}/price_label"
    if _load_if_saved(spark, Classifier.load, saved) is None:
        train_price_classifier(spark, folder)
    _predict(_t(spark, folder).enriched(), _load_if_saved(spark, Classifier.load, saved)).write.parquet(path)
    return spark.read.parquet(path)


# -- daily sequences ------------------------------------------------------------------------

def daily_label_series(spark, folder) -> DataFrame:
    from tickerpulse.operators.sequences import daily_label_series as _dls
    return _dls(_t(spark, folder).enriched())


def sliding_sequences(spark, folder) -> DataFrame:
    from tickerpulse.operators.sequences import daily_label_series as _dls
    from tickerpulse.operators.sequences import sliding_sequences as _ss
    return _ss(_dls(_t(spark, folder).enriched()))


def chronological_split(spark, folder) -> DataFrame:
    from tickerpulse.operators.sequences import chronological_split as _cs
    return _cs(sliding_sequences(spark, folder)).select("label_date", "is_test")


def standardize(spark, folder) -> DataFrame:
    from tickerpulse.operators.sequences import daily_label_series as _dls
    from tickerpulse.operators.sequences import standardize as _std
    return _std(_dls(_t(spark, folder).enriched()))


def sequence_model(spark, folder) -> DataFrame:
    from tickerpulse.operators.sequences import chronological_split as _cs
    from tickerpulse.operators.sequences import fit_sequence_model
    split = _cs(sliding_sequences(spark, folder)).persist()
    model = fit_sequence_model(split.where(~F.col("is_test")))
    return model.predict(split.where(F.col("is_test"))).select(
        "label_date", "label", "confidence", "probabilities")


def train_sequence_model(spark, folder) -> DataFrame:
    from tickerpulse.plans.forecasting import train_sequence_model as _job
    from tickerpulse.session import new_run_dir
    return _job(_t(spark, folder).enriched(), f"{model_dir(spark)}/sequence",
                new_run_dir(spark, "reports/sequence_eval"))


def train_ticker_sequence_model(spark, folder) -> DataFrame:
    """One next-day model from the daily windows of every ticker; its answers for their latest windows."""
    from tickerpulse.plans.forecasting import train_shared_sequence_model as _job
    from tickerpulse.session import new_run_dir
    return _job(_t(spark, folder).enriched(), f"{model_dir(spark)}/ticker_sequence",
                new_run_dir(spark, "reports/ticker_sequence"))


# -- forecasting ----------------------------------------------------------------------------

def _inputs(t: NewsTables, keys=()):
    from tickerpulse.operators.forecast import forecast_inputs as _fi
    return _fi(rp.daily_series(t.scored_linked() if "ticker" in keys else t.scored(), keys), keys)


def forecast_inputs(spark, folder) -> DataFrame:
    return _inputs(_t(spark, folder)).select("measure", "date", "position", "value")


def future_dates(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import future_dates as _fd
    return _fd(_inputs(_t(spark, folder)))


def _fits(spark, folder, model: str):
    from tickerpulse.operators.forecast import fit_series
    return fit_series(_inputs(_t(spark, folder)), model)


def arima_forecast(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import forecast_rows
    return forecast_rows(_fits(spark, folder, "arima"))


def seasonal_forecast(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import forecast_rows
    return forecast_rows(_fits(spark, folder, "seasonal"))


def forecast_errors(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import forecast_errors as _fe
    from tickerpulse.operators.forecast import naive_fits
    inputs = _inputs(_t(spark, folder))
    return _fe(inputs, naive_fits(inputs))


def _stored_fits(spark, folder):
    """The series and both forecasters' fits, each computed once."""
    from tickerpulse.plans.forecasting import fit_both
    from tickerpulse.session import new_run_dir
    root = new_run_dir(spark, "forecast-fits")
    _inputs(_t(spark, folder)).write.parquet(f"{root}/inputs")
    inputs = spark.read.parquet(f"{root}/inputs")
    fit_both(inputs).write.parquet(f"{root}/fits")
    return spark.read.parquet(f"{root}/fits"), inputs


def forecast_winner(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import forecast_winner as _fw
    from tickerpulse.operators.forecast import model_errors
    return _fw(model_errors(*_stored_fits(spark, folder)))


def forecast_points(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import forecast_points as _fp
    return _fp(*_stored_fits(spark, folder))


def forecast_daily_signals(spark, folder) -> DataFrame:
    from tickerpulse.plans.forecasting import forecast_daily_signals as _job
    from tickerpulse.session import new_run_dir
    return _job(_t(spark, folder).scored(), new_run_dir(spark, "reports/forecast"))


def latest_forecast(spark, folder) -> DataFrame:
    """Save a fortnight's forecast, then a week's, and read the latest report back."""
    from tickerpulse.plans.forecasting import forecast_daily_signals as _job
    from tickerpulse.plans.forecasting import latest_forecast as _latest
    from tickerpulse.session import new_run_dir
    root, scored = new_run_dir(spark, "forecasts"), _t(spark, folder).scored()
    for run, horizon in (("fortnight", 14), ("week", 7)):
        _job(scored, f"{root}/{run}", horizon=horizon)
    return _latest(spark, root)


def backtest_forecasts(spark, folder) -> DataFrame:
    """How far off each forecaster was, one to seven days ahead, as of many past days."""
    from tickerpulse.operators.backtest import backtest
    return backtest(_inputs(_t(spark, folder)))


def forecast_per_ticker(spark, folder) -> DataFrame:
    from tickerpulse.operators.forecast import fit_series, forecast_rows
    inputs = _inputs(_t(spark, folder), keys=("ticker",))
    return forecast_rows(fit_series(inputs, "arima", keys=("ticker",)), keys=("ticker",)) \
        .drop("model")


def label_train_forecast(spark, folder) -> DataFrame:
    """Enrich (written), train the price classifier, then forecast the daily series."""
    board = train_price_classifier(spark, folder)
    board.collect()
    return forecast_daily_signals(spark, folder)


# -- scoring runs, the store and exports ----------------------------------------------------

def enrich_with_prices(spark, folder) -> DataFrame:
    """The labelling job: the enriched table, written to a new run folder and read back."""
    from tickerpulse.session import new_run_dir
    path = new_run_dir(spark, "enriched")
    _t(spark, folder).enriched().write.parquet(path)
    return spark.read.parquet(path)


def _scoring_run(spark, folder):
    from tickerpulse.plans.scoring import score_new_articles as _job
    from tickerpulse.session import new_run_dir
    t = _t(spark, folder)
    store = _store(t, "scoring-store")
    return store, _job(store, t.lexicon, new_run_dir(spark, "scoring-runs"))


def score_new_articles(spark, folder) -> DataFrame:
    return _scoring_run(spark, folder)[1].scored


def article_current_state(spark, folder) -> DataFrame:
    store, _run = _scoring_run(spark, folder)
    return store.current().select("article_id", "processed", "processed_at", "sentiment",
                                  "keywords", "sector", "risk_score", "risk_label",
                                  "sentiment_label")


def export_scored(spark, folder) -> DataFrame:
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.exports import export_scored as _export
    return _export(_t(spark, folder).scored(), new_run_dir(spark, "exports"))


def scan_scored(spark, folder) -> DataFrame:
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.exports import export_scored as _export
    from tickerpulse.sources.exports import scan_scored as _scan
    path = new_run_dir(spark, "exports")
    _export(_t(spark, folder).scored(), path)
    return _scan(spark, path)


def pick_snapshot(spark, folder) -> DataFrame:
    """Two export runs (the whole table, then the work queue); both choice rules."""
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.exports import export_scored as _export
    from tickerpulse.sources.exports import pick_snapshot as _pick
    root = new_run_dir(spark, "snapshots")
    _export(_t(spark, folder).scored(), f"{root}/run-1-all")
    _export(score_new_articles(spark, folder), f"{root}/run-2-queue")
    return _pick(spark, root, "newest").unionByName(_pick(spark, root, "largest"))


def json_reports(spark, folder) -> DataFrame:
    """An evaluation and the forecasts as nested JSON reports, read back.

    The evaluation is that of sentiment as a guess at the price movement. ``report`` says
    which of the two a row is; the columns of the other are null.
    """
    from tickerpulse.operators.metrics import evaluation
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.exports import write_forecast_report, write_report
    rule = evaluation(_rule_predictions(_t(spark, folder)), "price_label", "prediction", SENTIMENT_SCORES,
                      "price_label", "sentiment")
    evaluated = write_report(rule, new_run_dir(spark, "reports/evaluation"))
    forecast = write_forecast_report(forecast_points(spark, folder), new_run_dir(spark, "reports/json"))
    return (forecast.withColumn("report", F.lit("forecast"))
            .unionByName(evaluated.withColumn("report", F.lit("evaluation")), allowMissingColumns=True))


def _load_models(spark):
    from tickerpulse.operators.models import Classifier
    from tickerpulse.operators.sequences import SequenceModel
    root = model_dir(spark)
    return (_load_if_saved(spark, Classifier.load, f"{root}/price_label"),
            _load_if_saved(spark, SequenceModel.load, f"{root}/sequence"))


def _load_if_saved(spark, loader, path: str):
    """The model at ``path``, or None where none was ever saved; a damaged one is an error."""
    from tickerpulse.sources.folders import path_exists
    return loader(spark, path) if path_exists(spark, path) else None


def model_store(spark, folder) -> DataFrame:
    """Train and save the price and sequence models, load them back, tolerate a missing one."""
    from tickerpulse.operators.models import Classifier
    train_price_classifier(spark, folder).collect()
    train_sequence_model(spark, folder).collect()
    price, seq = _load_models(spark)
    missing = _load_if_saved(spark, Classifier.load, f"{model_dir(spark)}/no_such_target")
    rows = [("price_label", price is not None, price.kind if price else None,
             price.labels if price else None),
            ("sequence", seq is not None, "mlp" if seq and seq.model else None,
             seq.labels if seq else None),
            ("no_such_target", missing is not None, None, None)]
    return spark.createDataFrame(rows, "target string, loaded boolean, kind string, "
                                       "labels array<string>")


def predict_requests(spark, folder) -> DataFrame:
    """Answers with the models the training jobs saved in the shared folder (if any)."""
    from tickerpulse.operators.predict import predict_requests as _predict
    t = _t(spark, folder)
    price, seq = _load_models(spark)
    return _predict(t.table("predict_requests"), t.lexicon, t.alias_list, price, seq)


def stream_predict_requests(spark, folder) -> DataFrame:
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.tables import table_path
    from tickerpulse.streaming.predict import run_predict_stream
    t = _t(spark, folder)
    price, seq = _load_models(spark)
    root = new_run_dir(spark, "predict-stream")
    return run_predict_stream(spark, table_path(folder, "predict_requests"), t.lexicon,
                              t.alias_list, f"{root}/answers", f"{root}/checkpoint", price, seq)


def stream_score_articles(spark, folder) -> DataFrame:
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.tables import table_path
    from tickerpulse.streaming.scoring import run_score_stream
    t = _t(spark, folder)
    store = _store(t, "score-stream-store")
    return run_score_stream(spark, table_path(folder, "articles"), t.lexicon, t.keyword_model,
                            store, f"{store.root}/scored", f"{store.root}/checkpoint")


def stream_daily_series(spark, folder) -> DataFrame:
    from tickerpulse.session import new_run_dir
    from tickerpulse.sources.tables import table_path
    from tickerpulse.streaming.scoring import run_daily_stream
    root = new_run_dir(spark, "daily-stream")
    return run_daily_stream(spark, table_path(folder, "articles"), _t(spark, folder).lexicon,
                            f"{root}/daily", f"{root}/checkpoint")


# -- further reports ------------------------------------------------------------------------

def source_daily_signals(spark, folder) -> DataFrame:
    """The daily sentiment and risk series keyed by wire (source, compared exactly)."""
    return rp.daily_series(_t(spark, folder).scored(), keys=("source",))


def ticker_price_kpis(spark, folder) -> DataFrame:
    """Per ticker: how its labelled articles split into bullish, bearish and neutral moves."""
    return rp.ticker_price_kpis(_t(spark, folder).enriched())


def ticker_risk_alerts(spark, folder) -> DataFrame:
    """Days on which a company's news is unusually risky by its own standards."""
    from tickerpulse.operators.signals import risk_alerts
    return risk_alerts(ticker_daily_signals(spark, folder))


def sentiment_return_lags(spark, folder) -> DataFrame:
    """Whether news sentiment leads or follows the share price, per ticker and over all."""
    from tickerpulse.operators.signals import sentiment_return_lags as _lags
    t = _t(spark, folder)
    return _lags(t.scored_linked(), t.closes())


def trending_keywords(spark, folder) -> DataFrame:
    """What the news is suddenly about, week by week."""
    from tickerpulse.operators.trending import trending_keywords as _trending
    return _trending(_t(spark, folder).articles)


def price_label_history(spark, folder) -> DataFrame:
    """Which price label was known when, for training without hindsight."""
    from tickerpulse.operators.label_history import price_label_history as _history
    t = _t(spark, folder)
    return _history(_pairs(t), t.table("price_bars"))


def walk_forward_price_model(spark, folder) -> DataFrame:
    """Each quarter's price labels as predicted by models that knew only what came before."""
    from tickerpulse.plans.walk_forward import walk_forward
    return walk_forward(enrich_with_prices(spark, folder))


def run_all_phases(spark, folder) -> DataFrame:
    """The complete run, from landed feeds to forecasts, on a store of its own over the folder's articles."""
    from tickerpulse.plans.phases import run_all_phases as _job
    from tickerpulse.session import new_run_dir
    t = _t(spark, folder)
    return _job(t.table("feed_payloads"), _store(t, "complete-store"), t.lexicon, t.table("ticker_aliases"),
                t.table("price_bars"), new_run_dir(spark, "complete-runs"), model_dir(spark))
