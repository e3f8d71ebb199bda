"""Prevents name collisions between input columns and an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

ROW_KEY = ("id", "text_hash")


class PositionalTable:
    """A DataFrame wrapper that aliases columns by position until ``restore`` reapplies their original names."""

    def __init__(self, table: DataFrame):
        self._names = table.columns
        self._folded = [name.lower() for name in self._names]
        self.frame = table.toDF(*(f"_{index}" for index in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        return col(self.alias_of(name))

    def alias_of(self, name: str) -> str:
        """Return the positional alias of an input column in ``frame``."""
        if name.lower() not in self._folded:
            raise ValueError(f"the table has no column {name!r}, only {self._names}")
        return f"_{self._folded.index(name.lower())}"

    def text(self, name: str = "text") -> Column:
        """Return the column as valid UTF-8, with nulls replaced by empty strings."""
        return coalesce(make_valid_utf8(self[name].cast("string")), lit(""))

    def keyed(self) -> DataFrame:
        """Return the documents with the non-null ``ROW_KEY`` columns added.

        The text hash distinguishes documents whose ``doc_id`` is null or non-unique.
        """
        return self.frame.withColumns(
            {
                "id": coalesce(self["doc_id"].cast("long"), lit(-1)),
                "text_hash": F.hash(self["text"]),
            }
        )

    def restore(self, df: DataFrame, /, **result_cols: Column) -> DataFrame:
        """Select the input columns from ``df`` under their original names, followed by the result columns.

        A result column replaces the input column of the same name.
        """
        input_cols = [
            result_cols.get(lower_name, col(f"_{index}")).alias(name)
            for index, (name, lower_name) in enumerate(zip(self._names, self._folded))
        ]
        return df.select(
            *input_cols,
            *(
                column.alias(name)
                for name, column in result_cols.items()
                if name not in self._folded
            ),
        )
