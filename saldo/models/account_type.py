"""Classify accounts as assets or liabilities from their posting activity, to suggest missing or invalid types."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from saldo.functions.accounts import has_known_type, is_asset
from saldo.functions.columns import first_matching_label, named_columns
from saldo.marts.legs import legs
from saldo.models.training import double_literal, training_set
from saldo.operators.versions import ACCOUNT, latest
from saldo.session import checkpoint

_LABEL = f"CAST({is_asset('known_type')} AS double)"

# Assets are debited more often than they are credited. A debit surplus is stronger evidence in a larger
# sample of legs, so it is encoded as a smoothed ratio, a z-score and a scaled count.
_SURPLUS = "(debit_legs - credit_legs)"
_FEATURES = (
    "ln((debit_legs + 2) / (credit_legs + 2))",
    f"tanh({_SURPLUS} / sqrt(legs) / 3)",
    f"asinh({_SURPLUS} / 10)",
    "ln(legs)",
    "log1p(debit_volume / (debit_legs + 1)) - log1p(credit_volume / (credit_legs + 1))",
    "log1p((debit_volume + credit_volume) / legs)",
)


def suggest_types(
    postings: DataFrame, accounts: DataFrame, min_legs: int = 5
) -> DataFrame:
    """Predict ``p_asset`` by logistic regression for every account with at least ``min_legs`` legs.

    Accounts are scored regardless of ``role``, which is ``unknown`` for those without a valid type. Of the rest,
    keys divisible by five are held out as ``test``, and the model is fitted only on the remainder, ``train``.
    """
    known_types = latest(accounts, ACCOUNT, "char_type").filter(
        has_known_type("char_type")
    )
    role = first_matching_label(
        unknown="known_type IS NULL", test="account_rk % 5 = 0", train="true"
    )
    examples = checkpoint(
        _aggregate_activity(postings)
        .filter(f"legs >= {min_legs}")
        .join(
            known_types.withColumnRenamed("char_type", "known_type"),
            "account_rk",
            "left",
        )
        .select("*", *named_columns(role=role))
    )
    p_asset = _fit(
        examples.filter("role = 'train'").select("*", *named_columns(label=_LABEL))
    )
    return examples.select(
        "account_rk", "legs", "known_type", "role", *named_columns(p_asset=p_asset)
    )


def evaluate_on_test_set(predictions: DataFrame) -> DataFrame:
    """Return one row with the test mean squared error of the model and of a mean training label baseline."""
    return predictions.agg(
        *named_columns(
            test_accounts="count_if(role = 'test')",
            model_error=f"avg(pow(p_asset - {_LABEL}, 2)) FILTER (WHERE role = 'test')",
            train_share=f"avg({_LABEL}) FILTER (WHERE role = 'train')",
            test_share=f"avg({_LABEL}) FILTER (WHERE role = 'test')",
        )
    ).selectExpr(
        "test_accounts",
        "model_error",
        "test_share * pow(1 - train_share, 2) + (1 - test_share) * pow(train_share, 2) AS constant_error",
    )


def _aggregate_activity(postings: DataFrame) -> DataFrame:
    aggregates = {"legs": "count(*)"}
    for side in ("debit", "credit"):
        aggregates[f"{side}_legs"] = f"count_if(side = '{side}')"
        aggregates[f"{side}_volume"] = (
            f"coalesce(CAST(sum(abs(amount)) FILTER (WHERE side = '{side}') AS double), 0)"
        )
    return (
        legs(postings)
        .filter("account_rk IS NOT NULL")
        .groupBy("account_rk")
        .agg(*named_columns(**aggregates))
    )


def _fit(train: DataFrame) -> str:
    """Fit the model and return its probability as a SQL expression, or a constant if either class is missing."""
    row_count, positive_rate = train.agg(
        *named_columns(size="count(*)", share="coalesce(avg(label), 0.5D)")
    ).first()
    if not row_count or positive_rate in (0, 1):
        return double_literal(positive_rate)
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(
        training_set(train, row_count, _FEATURES, "label")
    )
    terms = (
        f"{double_literal(weight)} * ({feature})"
        for weight, feature in zip(model.coefficients, _FEATURES)
    )
    return f"1 / (1 + exp(-({double_literal(model.intercept)} + {' + '.join(terms)})))"
