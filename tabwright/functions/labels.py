"""Column expressions to extract and normalize raw labels and map them to binary classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tabwright.functions.values import as_column
from tabwright.specs import Classes

# The census income classes, used by default unless others are provided or inferred.
INCOME = Classes(negative="<=50K", positive=">50K")

# Every character with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def clean_label(raw_label: Column | str) -> Column:
    """Remove all periods, then trim whitespace. Case and inner spaces are preserved."""
    raw_label = as_column(raw_label)
    trimmed = F.btrim(F.replace(raw_label, F.lit("."), F.lit("")), F.lit(WHITESPACE))
    return F.when(raw_label.isin(*INCOME), raw_label).otherwise(trimmed)


def unwrap_label(label_array: Column | str) -> Column:
    """Return the first array element as the raw label, ignoring trailing annotations. Null or empty arrays give null."""
    return F.get(label_array, 0)


def label_to_string(label: Column, dtype: DataType) -> Column:
    """Cast a raw label of any type to string, using the first element of an array or the first field of a struct."""
    if isinstance(dtype, ArrayType):
        return label_to_string(unwrap_label(label), dtype.elementType)
    if isinstance(dtype, StructType):
        return label_to_string(label[dtype[0].name], dtype[0].dataType)
    return label.cast("string")


def is_positive(label: Column | str, classes: Classes = INCOME) -> Column:
    """Return true for the positive class, false for the negative class and null otherwise."""
    label = as_column(label)
    return F.when(label == classes.positive, True).when(
        label == classes.negative, False
    )


def class_name(positive: Column | str, classes: Classes = INCOME) -> Column:
    """Map a boolean to its class name. The inverse of :func:`is_positive`."""
    positive = as_column(positive)
    return F.when(positive, classes.positive).when(~positive, classes.negative)
