"""Interest category flags from free interest text.

The taxonomy is a table of (category, keyword) rows. It is aggregated to one
array value, which the queries read as a scalar subquery: rows are tested
against it where they are, without a join against the keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresponse.constants import CATEGORY_CODE_FIXES, KEYWORD_SPELLING_FIXES

CATEGORY_CODE = "^iab[0-9]+$"


def keywords_by_category(keywords: DataFrame) -> Column:
    """The interest keyword table as one value: an array of (category,
    keyword, is_code), keywords in lower case."""
    word = F.lower("keyword")
    entries = F.collect_set(F.struct(F.col("category").cast("int").alias("category"), word.alias("keyword"),
                                     word.rlike(CATEGORY_CODE).alias("is_code")))
    return keywords.where(F.col("category").isNotNull() & F.col("keyword").isNotNull()).agg(entries).scalar()


def corrected_keywords(keywords: DataFrame) -> DataFrame:
    """The keyword table with the category-code and spelling fixes applied."""
    fixed = F.col("keyword")
    for wrong, right in KEYWORD_SPELLING_FIXES.items():
        fixed = F.when(F.col("keyword") == wrong, right).otherwise(fixed)
    for category, (wrong, right) in CATEGORY_CODE_FIXES.items():
        fixed = F.when((F.col("category") == category) & (F.col("keyword") == wrong), right).otherwise(fixed)
    return keywords.select("category", fixed.alias("keyword"))


CATEGORIES = "_interest_categories"


def with_interest_categories(df: DataFrame, taxonomy: Column, text: str = "interests",
                             whole_codes: bool = False) -> DataFrame:
    """``df`` with a column for ``interest_flags``: the categories with a
    keyword in the lower-cased text (NULL text has none).

    With ``whole_codes`` a category code such as ``iab1`` only matches where no
    digit follows it.
    """
    def found(lowered: Column) -> Column:
        def occurs(entry: Column) -> Column:
            match = lowered.contains(entry["keyword"])
            if whole_codes:
                match = match & (~entry["is_code"]
                                 | F.rlike(lowered, F.concat(entry["keyword"], F.lit("(?![0-9])"))))
            return match
        return F.transform(F.filter("_taxonomy", occurs), lambda entry: entry["category"])

    # the array of one text lowers it once instead of once for each keyword
    categories = F.get(F.transform(F.array(F.lower(text)), found), 0)
    return df.withColumn("_taxonomy", taxonomy).withColumn(CATEGORIES, categories).drop("_taxonomy")


def interest_flags(n_categories: int = 26) -> list[Column]:
    """Flags ``i1``..``iN``: 2 for the categories found in the text, else 1."""
    return [F.when(F.array_contains(CATEGORIES, k), 2).otherwise(1).alias(f"i{k}")
            for k in range(1, n_categories + 1)]
