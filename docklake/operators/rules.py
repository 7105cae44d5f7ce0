"""Named row validation rules. Filtering, quarantine and failure counts share one ordered set for consistency."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def _fails(rule: Column) -> Column:
    return ~rule.eqNullSafe(True)


def passes_all(rules: Rules) -> Column:
    """Return a predicate for rows that pass every rule. A rule that evaluates to null counts as a failure."""
    return reduce(and_, rules.values())


def first_failure(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null if it passes them all."""
    return F.coalesce(*(F.when(_fails(rule), name) for name, rule in rules.items()))


def count_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that fail each rule, and the rows for which it is the first failure, in a single scan."""
    evaluated = df.withColumn("first_failure", first_failure(rules))
    counts = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(name).alias("rule_name"),
            F.count_if(_fails(rule)).alias("failed"),
            F.count_if(F.col("first_failure") == name).alias("failed_first"),
        )
        for rule_no, (name, rule) in enumerate(rules.items(), start=1)
    ]
    return evaluated.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
