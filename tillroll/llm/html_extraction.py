"""Extract the main text of web pages, using a decision tree to classify each block as content or boilerplate."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.llm.html_blocks import FEATURES, parse_blocks, extract_features
from tillroll.llm.texts import make_batched_text_udf, sanitize_text

_PLACEHOLDER = re.compile(r"\[([+-])(\d+)-(\d+)]")


def build_training_blocks(spark: SparkSession, pages_per_layout: int = 12) -> DataFrame:
    """Build the default training set from a few hand-labelled layouts, with `FEATURES` and `is_main` per block."""
    layouts = (
        (files(__package__) / "labelled_layouts.html")
        .read_text(encoding="utf-8")
        .split("\n\n")
    )
    rng = random.Random(0)

    def expand_placeholder(placeholder: re.Match) -> str:
        label, min_words, max_words = placeholder.groups()
        return " ".join(label * rng.randint(int(min_words), int(max_words)))

    pages = (
        parse_blocks(_PLACEHOLDER.sub(expand_placeholder, layout))
        for layout in layouts * pages_per_layout
    )
    rows = [
        dict(zip(FEATURES, map(float, features)), is_main="+" in block.text)
        for blocks in pages
        for block, features in zip(blocks, extract_features(blocks))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def _tree_to_tuples(node) -> tuple | bool:
    """Convert a fitted tree to nested (feature, threshold, left, right) tuples that Python workers can traverse."""
    if not node.numDescendants():
        return node.prediction() == 1
    split = node.split()
    return (
        split.featureIndex(),
        split.threshold(),
        _tree_to_tuples(node.leftChild()),
        _tree_to_tuples(node.rightChild()),
    )


@dataclass(frozen=True)
class BlockClassifier:
    tree: tuple | bool

    @classmethod
    def fit(cls, training_df: DataFrame, max_depth: int = 10) -> BlockClassifier:
        """Train on a DataFrame with the schema returned by `build_training_blocks`. Rows with nulls are dropped."""
        examples = training_df.select(
            *FEATURES, col("is_main").cast("double").alias("label")
        ).dropna()
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples)
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=64, impurity="entropy", seed=0
        )
        return cls(_tree_to_tuples(estimator.fit(vectors)._java_obj.rootNode()))

    def is_main(self, features: tuple[float, ...]) -> bool:
        node = self.tree
        while isinstance(node, tuple):
            feature_index, threshold, left, right = node
            node = left if features[feature_index] <= threshold else right
        return node

    def main_text(self, html: str) -> str:
        blocks = parse_blocks(html)
        return " ".join(
            block.text
            for block, features in zip(blocks, extract_features(blocks))
            if self.is_main(features)
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and the main `text` for every input row (`page_id`, `url`, `html`), regardless of id.

        The text consists of the main content blocks in page order, joined by single spaces. It is empty if there are
        none or if `html` is null. Each page is parsed and classified within one task, so no shuffle is needed.
        """
        main_text_udf = make_batched_text_udf(
            lambda batch: pa.array(map(self.main_text, batch.to_pylist()), pa.string()),
            "string",
        )
        return pages.select(
            "page_id", "url", main_text_udf(sanitize_text("html")).alias("text")
        )
