"""Feature vectors restricted to the hash slots that occur in the training data.

Unused slots get zero weight, so dropping them does not affect predictions. It does reduce cost:
`VectorAssembler` stores schema metadata for every slot, and training sends a weight per slot to
every task on each iteration and holds about twenty such vectors on one node.
"""

import zlib
from base64 import b64decode, b64encode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode_outer,
    lit,
    transform,
    unwrap_udt,
)


def _shift_slots(slots: Column, offset: Column) -> Column:
    return transform(slots, lambda slot: slot + offset)


def _concat_sparse_entries(df: DataFrame, columns: list[str]) -> tuple[Column, Column]:
    """Concatenate sparse vector or numeric ``columns`` into arrays of slots and values."""
    slots, values, offset = [], [], lit(0)
    for name in columns:
        if isinstance(df.schema[name].dataType, VectorUDT):
            vector = unwrap_udt(name)
            slots.append(_shift_slots(vector["indices"], offset))
            values.append(vector["values"])
            offset += vector["size"]
        else:
            slots.append(array(offset))
            values.append(array(col(name).cast("double")))
            offset += 1
    return concat(*slots), concat(*values)


def _encode_slots(slots: Sequence[int] | str) -> str:
    """Encode ``slots`` as a compressed base64 bitmap. Already encoded strings pass through."""
    if isinstance(slots, str):
        return slots
    mask = np.zeros(np.max(slots, initial=0) + 1, bool)
    mask[slots] = True
    return b64encode(zlib.compress(np.packbits(mask))).decode()


def _decode_slots(slots: str) -> np.ndarray:
    bitmap = np.frombuffer(zlib.decompress(b64decode(slots)), np.uint8)
    return np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)


class UsedSlotSelectorModel(
    Model, HasInputCols, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a feature vector with one dimension per entry in ``slots``, dropping all other slots."""

    slots = Param(Params._dummy(), "slots", "the slots in use", _encode_slots)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        used_slots = _decode_slots(self.getOrDefault(self.slots))

        @arrow_udf(VectorUDT())
        def assemble(slots: pa.Array, values: pa.Array) -> pa.Array:
            flat_slots = slots.flatten().to_numpy()
            offsets = slots.offsets.to_numpy()
            indices = np.searchsorted(used_slots, flat_slots).astype(np.int32)
            is_used = used_slots.take(indices, mode="clip") == flat_slots
            offsets = np.append(0, np.cumsum(is_used))[offsets - offsets[0]].astype(
                np.int32
            )
            fields = {
                "type": pa.array(np.zeros(len(slots), np.int8)),
                "size": pa.array(np.full(len(slots), len(used_slots), np.int32)),
                "indices": pa.ListArray.from_arrays(offsets, indices[is_used]),
                "values": pa.ListArray.from_arrays(
                    offsets, values.flatten().to_numpy()[is_used]
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        features = assemble(*_concat_sparse_entries(dataset, self.getInputCols()))
        features_col = self.getFeaturesCol()
        metadata = {"ml_attr": {"num_attrs": len(used_slots)}}
        return dataset.withColumn(features_col, features).withMetadata(
            features_col, metadata
        )


class UsedSlotSelector(Estimator, HasInputCols):
    """Collects the distinct slots used in ``columns``; the hash table sizes bound their count."""

    def __init__(self, columns: list[str]):
        super().__init__()
        self.set(self.inputCols, columns)

    def _fit(self, dataset: DataFrame) -> UsedSlotSelectorModel:
        slots, _ = _concat_sparse_entries(dataset, self.getInputCols())
        used_slots = (
            dataset.select(explode_outer(slots))
            .distinct()
            .toArrow()
            .column(0)
            .drop_null()
        )
        model = UsedSlotSelectorModel()
        model.set(model.inputCols, self.getInputCols())
        model.set(model.slots, used_slots.to_numpy())
        return model
