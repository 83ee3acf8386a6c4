"""Synthetic customer data of any size, for trying the library without a real dataset."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.draws import DEFAULT_SEED, poisson, uniform, weighted_index
from siftwell.operators.features import flag_high_value
from siftwell.operators.splitting import inject_nulls

# Value distributions of the categorical columns, and the fraction of nulls to inject per column.
CATEGORY_PROBABILITIES = {
    "region": {"North": 0.25, "South": 0.25, "East": 0.25, "West": 0.25},
    "gender": {"M": 0.5, "F": 0.5},
    "education": {"High School": 0.3, "Bachelor": 0.4, "Master": 0.2, "PhD": 0.1},
}
MISSING_RATES = {"income": 0.05, "spending_score": 0.03}


def generate_sample_customers(
    spark: SparkSession, n_rows: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with eight random attributes. The high-value label is computed before nulls are injected."""

    def draw_uniform(salt: str) -> Column:
        return uniform(["customer_id"], seed, salt)

    def draw_normal(name: str, mean: float, std: float) -> Column:
        radius = F.sqrt(-2 * F.log(draw_uniform(f"{name} radius")))
        angle = 2 * math.pi * draw_uniform(f"{name} angle")
        return mean + std * radius * F.cos(angle)

    attributes = {
        "age": draw_normal("age", 35, 12).cast("bigint"),
        "income": draw_normal("income", 50000, 15000),
        "spending_score": draw_normal("spending_score", 50, 25),
        "years_as_customer": -3 * F.log(draw_uniform("years_as_customer")),
        "num_purchases": poisson(draw_uniform("num_purchases"), 12).cast("bigint"),
    }
    for name, probabilities in CATEGORY_PROBABILITIES.items():
        attributes[name] = F.lit(list(probabilities))[
            weighted_index(draw_uniform(name), list(probabilities.values()))
        ]
    customers = flag_high_value(
        spark.range(1, n_rows + 1).toDF("customer_id").withColumns(attributes)
    )
    return inject_nulls(customers, ["customer_id"], MISSING_RATES, seed)
