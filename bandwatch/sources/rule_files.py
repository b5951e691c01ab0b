"""Read and write hand-edited CSV rule files.

The first non-blank line is always skipped as the header; fields are mapped by position. An invalid
integer sets only that field to null, so a malformed line never fails the load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    lit,
    posexplode,
    split,
)

from bandwatch.functions.parsing import parse_strict_int
from bandwatch.operators.rules import normalize_rules
from bandwatch.schemas import BOUND_COLUMNS, RULE_COLUMNS, UNUSED_BOUND
from bandwatch.sources.files import FileSystemClient

# Quotes in a quoted field are escaped by doubling, as spreadsheets do. Backslashes are literal.
# The parser fails on lines with more than `maxColumns` fields, so the limit is set very high.
CSV_DIALECT = {"escape": '"', "maxColumns": "1000000"}

_RAW_RULES_SCHEMA = ", ".join(f"{name} STRING" for name in RULE_COLUMNS)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from the CSV file or directory at `path`, converting unused bounds to null.

    Each file is read eagerly, once and in full, so replacing it later does not affect the result.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(path):
        raise FileNotFoundError(f"no rule file at {path}")
    paths = (
        [path] if fs.is_file(path) else [f"{path}/{name}" for name in fs.names(path)]
    )
    csv_texts = array(*(lit(fs.read_text(file_path)) for file_path in paths)).cast(
        "array<string>"
    )
    return parse_revisions(spark.tvf.explode(csv_texts).toDF("csv_text"))


def write_rules(rules: DataFrame, output_dir: str) -> None:
    """Write rules to a new `output_dir` as CSV files that `read_rules` can load."""
    filled_rules = rules.select(*RULE_COLUMNS).fillna(UNUSED_BOUND, list(BOUND_COLUMNS))
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    filled_rules.write.options(**CSV_DIALECT, **whitespace_options).csv(
        output_dir, header=True
    )


def parse_revisions(rule_files: DataFrame) -> DataFrame:
    """Parse the file contents in `csv_text` into one row per rule, preserving other columns."""
    passthrough_cols = [name for name in rule_files.columns if name != "csv_text"]
    lines = F.filter(split("csv_text", r"\r?\n"), lambda line: line.rlike(r"\S"))
    return _cast_rule_columns(
        rule_files.select(*passthrough_cols, posexplode(lines).alias("line_no", "line"))
        .filter("line_no > 0")
        .select(
            *passthrough_cols,
            inline(array(from_csv("line", _RAW_RULES_SCHEMA, CSV_DIALECT))),
        )
    )


def _cast_rule_columns(rules: DataFrame) -> DataFrame:
    int_cols = {
        name: parse_strict_int(col(name)) for name in RULE_COLUMNS if name != "message"
    }
    return normalize_rules(
        rules.withColumns(int_cols | {"message": expr("nullif(message, '')")})
    )
