"""Map class indexes and probability arrays to class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    get,
    isnan,
    lit,
    size,
    struct,
    transform,
    when,
)


def encode_label(label: Column, class_names: Column) -> Column:
    """Return the zero-based index of `label` in `class_names`, or -1 if it is not found."""
    return (array_position(class_names, label) - 1).cast("int")


def argmax_label(probabilities: Column, class_names: Column) -> Column:
    """Return the class name with the highest probability, taking the first on ties."""
    return get(class_names, encode_label(array_max(probabilities), probabilities))


def decode_label(index: Column, class_names: Column) -> Column:
    """Return the class name at `index`, falling back to the index as a string."""
    return coalesce(get(class_names, index), index.cast("string"))


def labelled_probabilities(
    probabilities: Column, class_names: Column, prediction: Column
) -> Column:
    """Return an array of `(class_label, probability)` structs.

    Class names are used only if there is one per probability; otherwise the indexes serve as labels. If the model
    returned no probabilities, `prediction` is assigned a probability of 1.0.
    """
    valid_names = when(size(class_names) == size(probabilities), class_names)

    def make_entry(label: Column, probability: Column) -> Column:
        return struct(label.alias("class_label"), probability.alias("probability"))

    entries = transform(
        probabilities,
        lambda p, index: make_entry(
            decode_label(index, valid_names), when(~isnan(p), p)
        ),
    )
    return when(size(probabilities) > 0, entries).otherwise(
        array(make_entry(prediction, lit(1.0)))
    )
