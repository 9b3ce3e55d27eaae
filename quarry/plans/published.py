"""Jobs that write all their outputs and return the main one as stored.

Each takes the folder to write to; without one, the outputs go to a new folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import baskets, credit, flights, homes, letters, messages, tumors
from quarry.sources.storage import new_folder


def market_basket_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Association rules; also writes the parsed baskets as text and the itemset counts."""
    return baskets.run_market_basket_rules(spark, tables_dir, out_dir or new_folder(spark, "market-basket")).rules


def parse_basket_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed baskets; also writes them as text, one basket a line."""
    return baskets.run_parse_basket_lines(spark, tables_dir, out_dir or new_folder(spark, "basket-lines"))


def parse_labeled_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted messages; also writes the lines set aside."""
    return messages.run_parse_labeled_messages(spark, tables_dir, out_dir or new_folder(spark, "messages"))[0]


def prepare_spam_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training set of word lists; also writes the texts of each class and of both."""
    return messages.run_prepare_spam_corpus(spark, tables_dir, out_dir or new_folder(spark, "spam-corpus")).training


def write_message_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled feature table as saved."""
    return messages.run_write_message_features(spark, tables_dir, out_dir or new_folder(spark, "message-features"))


def flight_delay_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted flights with their label; also writes the flights set aside and why."""
    return flights.run_flight_delay_labels(spark, tables_dir, out_dir or new_folder(spark, "flight-labels"))[0]


def credit_records_rebased(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid applications; also writes the ids set aside."""
    return credit.run_credit_records_rebased(spark, tables_dir, out_dir or new_folder(spark, "credit-records"))[0]


def profile_message_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed messages; also writes lines without a tab, spam messages, and counts per label and keyword."""
    return messages.write_corpus_profile(messages.run_profile_message_corpus(spark, tables_dir), out_dir or new_folder(spark, "message-profile"))


def classify_messages_hashed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out scores of the hashed-count classifier; also writes the model and its accuracy."""
    return messages.write_classifier(messages.fit_classify_messages_hashed(spark, tables_dir), out_dir or new_folder(spark, "message-classifier"))


def spam_filter_tfidf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out scores of the spam filter; also writes the model and its accuracy."""
    return messages.write_classifier(messages.fit_spam_filter(spark, tables_dir), out_dir or new_folder(spark, "spam-filter"))


def flight_delay_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out predictions of the delay tree; also writes the model, its accuracy and its leaves."""
    out_dir = out_dir or new_folder(spark, "delay-tree")
    flights.run_flight_delay_tree(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/predictions")


def credit_risk_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out scores of the risk forest; also writes the model, AUC and error metrics, and its leaves."""
    out_dir = out_dir or new_folder(spark, "risk-forest")
    credit.run_credit_risk_forest(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/scores")


def diagnosis_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled diagnosis records; also writes the ids of incomplete ones."""
    return tumors.run_labeled_points(spark, tables_dir, out_dir or new_folder(spark, "diagnosis-points"), "diagnosis")[0]


def diagnosis_elastic_logistic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out diagnosis scores; also writes the model and its accuracy."""
    out_dir = out_dir or new_folder(spark, "diagnosis-model")
    tumors.run_elastic_logistic(spark, tables_dir, out_dir, "diagnosis")
    return spark.read.parquet(f"{out_dir}/diagnosis_scores")


def prognosis_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled prognosis records; also writes the ids of incomplete ones."""
    return tumors.run_labeled_points(spark, tables_dir, out_dir or new_folder(spark, "prognosis-points"), "prognosis")[0]


def prognosis_elastic_logistic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out prognosis scores; also writes the model and its accuracy."""
    out_dir = out_dir or new_folder(spark, "prognosis-model")
    tumors.run_elastic_logistic(spark, tables_dir, out_dir, "prognosis")
    return spark.read.parquet(f"{out_dir}/prognosis_scores")


def letter_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled letter samples; also writes the ids of samples with an unknown letter."""
    return letters.run_letter_labeled_points(spark, tables_dir, out_dir or new_folder(spark, "letter-points"))[0]


def letter_multinomial_logistic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rates per letter of the softmax model; also writes the model, confusion matrix, accuracy and weighted rates."""
    return letters.write_letter_fit(letters.fit_letters_logistic(spark, tables_dir), out_dir or new_folder(spark, "letter-logistic"))


def letter_voting_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rates per letter of the voting forest; also writes the model, confusion matrix, accuracy and weighted rates."""
    return letters.write_letter_fit(letters.fit_letters_forest(spark, tables_dir), out_dir or new_folder(spark, "letter-forest"))


def home_neighbourhood_kmeans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every home's cluster; also writes the centres, the total cost, the model and its PMML export."""
    out_dir = out_dir or new_folder(spark, "home-clusters")
    homes.run_home_neighbourhood_kmeans(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/assignments")


def home_price_estimates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each home's price beside an estimate from other homes; also writes the errors over all homes."""
    return homes.home_price_estimates(spark, tables_dir, out_dir or new_folder(spark, "home-prices"))


def flight_delay_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hits of the delay tree in each month, refitted on what was known before it; also writes every forecast."""
    return flights.flight_delay_backtest(spark, tables_dir, out_dir or new_folder(spark, "delay-backtest"))


def credit_scorecard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points for each range of each applicant field; also writes held-out scores and their AUC."""
    return credit.credit_scorecard(spark, tables_dir, out_dir or new_folder(spark, "scorecard"))


def letter_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Letters read from held-out and unlabelled samples; also writes those to check, the threshold and the model."""
    return letters.letter_readings(spark, tables_dir, out_dir or new_folder(spark, "letter-readings"))
