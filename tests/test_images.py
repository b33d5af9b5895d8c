"""Image operators on batches of any size."""

import numpy as np
import pandas as pd

from sparkwise.operators import images as I


def _batch(rows: int, side: int = 4) -> pd.DataFrame:
    pixels = list(np.random.default_rng(0).integers(0, 256, (rows, side * side)))
    return pd.DataFrame({"image_id": range(rows), "channels": 1, "height": side, "width": side, "pixels": pixels})


def test_resized_images_leave_in_small_batches():
    batch = _batch(250)
    parts = list(I._resized(224, 224)([batch, batch.iloc[:0]]))
    assert len(parts) > 1 and all(sum(map(len, part["values"])) <= I.VALUES_AT_ONCE for part in parts)
    whole = pd.concat(parts)
    assert whole["image_id"].tolist() == batch["image_id"].tolist()
    assert np.array_equal(whole["values"].iloc[-1], I.bilinear(batch["pixels"].iloc[-1].reshape(1, 4, 4).astype(float), 224, 224).ravel())


def test_augmented_images_leave_in_small_batches():
    batch = _batch(100, 256)
    parts = list(I._augmented(0, 42, 15.0, 10.0, (0.9, 1.1), 2, 0.5)([batch]))
    assert len(parts) > 1 and all(sum(map(len, part["values"])) <= I.VALUES_AT_ONCE for part in parts)
    assert pd.concat(parts)["image_id"].tolist() == batch["image_id"].tolist()


def test_images_of_several_shapes_are_filtered_in_one_batch():
    images = np.random.default_rng(2).random((3, 5, 6))
    kernel = [[0.0, 1.0, 2.0], [3.0, 4.0, 5.0], [6.0, 7.0, 8.0]]
    for flip in (True, False):
        found = I._filtered(images, kernel, "zero", flip)
        weights = np.array(kernel)[::-1, ::-1] if flip else np.array(kernel)
        assert np.allclose(found[1, 2, 3], (weights * images[1, 1:4, 2:5]).sum())
        assert np.allclose(found[2, 0, 0], (weights[1:, 1:] * images[2, :2, :2]).sum())


def test_filtering_keeps_other_columns_and_missing_pixels(spark):
    rows = [(1, 2, 2, [1.0, 2.0, 3.0, 4.0], "a"), (2, 1, 3, [1.0, None, 5.0], "b")]
    images = spark.createDataFrame(rows, "image_id long, height int, width int, values array<double>, note string")
    found = {r["note"]: r["values"] for r in I.convolve(images, "values", I.NEGATE_KERNEL).collect()}
    assert found == {"a": [-1.0, -2.0, -3.0, -4.0], "b": [-1.0, None, -5.0]}
