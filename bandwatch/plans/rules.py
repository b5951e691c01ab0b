"""Load, validate, compare and propose alert rules."""

from pyspark.sql import DataFrame, SparkSession

from bandwatch.analytics import rule_design, rule_revisions
from bandwatch.operators.register import compute_building_means
from bandwatch.operators.windows import compute_window_means
from bandwatch.sources.dataset import Dataset
from bandwatch.sources.rule_files import parse_revisions, write_rules
from bandwatch.workspace import materialize, new_temp_path


def load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rules from every saved revision of the CSV rule file."""
    return parse_revisions(
        Dataset(spark, data_dir).read("rule_files").drop("effective_from")
    )


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rule table for bands that cannot fire, duplicate codes and overlaps."""
    return rule_design.check_rules(Dataset(spark, data_dir).read("alert_rules"))


def backtest_rule_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule revision on the stored readings and report alert volume per code."""
    dataset = Dataset(spark, data_dir)
    return rule_revisions.backtest_revisions(
        compute_window_means(dataset.read("readings")), dataset.read("rule_files")
    )


def alerts_as_of_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate point-in-time alerts using the rule revision in effect at each window's end."""
    dataset = Dataset(spark, data_dir)
    return rule_revisions.generate_point_in_time_alerts(
        compute_window_means(dataset.read("readings")), dataset.read("rule_files")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that the newest rule revision would add and remove."""
    dataset = Dataset(spark, data_dir)
    means = compute_window_means(dataset.read("readings"))
    return rule_revisions.compute_change_impact(means, dataset.read("rule_files"))


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed window means that are not covered by any band."""
    dataset = Dataset(spark, data_dir)
    return rule_design.find_coverage_gaps(
        compute_window_means(dataset.read("readings")), dataset.read("alert_rules")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often building means would breach each candidate threshold."""
    dataset = Dataset(spark, data_dir)
    return rule_design.sweep_thresholds(
        compute_building_means(dataset.read("readings"), dataset.read("sensors"))
    )


def learn_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose alert bands outside each building's normal range, and save them as rule files."""
    dataset = Dataset(spark, data_dir)
    means = compute_building_means(dataset.read("readings"), dataset.read("sensors"))
    proposed_bands = materialize(rule_design.propose_bands(means), "proposals")
    write_rules(
        proposed_bands.withColumnRenamed("building_id", "id"),
        new_temp_path(spark, "rule-files"),
    )
    return proposed_bands


def backtest_learned_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each building's bands on earlier days and report how often they fire on the last day."""
    dataset = Dataset(spark, data_dir)
    means = compute_building_means(dataset.read("readings"), dataset.read("sensors"))
    return rule_design.evaluate_proposed_bands(means)
