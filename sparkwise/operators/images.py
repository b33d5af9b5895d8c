"""Image tables: validation and per-image transforms.

An image row holds ``channels``, ``height``, ``width`` and a flat pixel array
(channel after channel, row-major). Small fixed-size transforms (scaling,
grey conversion, block pooling) are array expressions evaluated in the JVM;
filtering and large resampling (resize, augmentation) run as vectorised NumPy
over Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .clean import once_per_key

# Luminance weights of the red, green and blue channels.
GREY_WEIGHTS = (0.2125, 0.7154, 0.0721)

# 3x3 edge detector: -1 everywhere and 8 at the centre.
EDGE_KERNEL = [[-1.0, -1.0, -1.0], [-1.0, 8.0, -1.0], [-1.0, -1.0, -1.0]]
SHARPEN_KERNEL = [[0.0, -1.0, 0.0], [-1.0, 5.0, -1.0], [0.0, -1.0, 0.0]]
NEGATE_KERNEL = [[0.0, 0.0, 0.0], [0.0, -1.0, 0.0], [0.0, 0.0, 0.0]]
BOX_KERNEL = [[1.0 / 9.0] * 3 for _ in range(3)]


def gaussian_kernel(size: int = 5, sigma: float = 1.0) -> list[list[float]]:
    r = size // 2
    k = np.array([[math.exp(-((a - r) ** 2 + (b - r) ** 2) / (2 * sigma**2)) for b in range(size)] for a in range(size)])
    return (k / k.sum()).tolist()


def expected_length() -> Column:
    return F.col("channels") * F.col("height") * F.col("width")


def ingest_status(images: DataFrame) -> DataFrame:
    """One row per distinct image_id with its array length, validity and reject reason."""
    df = once_per_key(images, "image_id")
    n = F.size("pixels")
    reason = F.when(n != expected_length(), "shape").when(F.col("label").isNull(), "no_label")
    return df.select(
        "image_id", "collection", "split", "label", "channels", "height", "width",
        n.cast("int").alias("n_values"), reason.isNull().alias("valid"), reason.alias("reason"),
    )


def valid_images(images: DataFrame, collections: list[str] | None = None) -> DataFrame:
    """Distinct images whose array matches the declared shape and that have a label."""
    df = once_per_key(images, "image_id").where((F.size("pixels") == expected_length()) & F.col("label").isNotNull())
    return df.where(F.col("collection").isin(collections)) if collections else df


def pixel_scale(collection: Column) -> Column:
    """Largest pixel value of a collection: 16 for the 8x8 digits, else 255."""
    return F.when(collection == "digits_8", F.lit(16.0)).otherwise(F.lit(255.0))


def normalize(df: DataFrame, mean: list[float] | None = None, std: list[float] | None = None) -> DataFrame:
    """Pixels to [0, 1], then (v - mean_c) / std_c per channel c (defaults 0.5, 0.5)."""
    mean = mean or [0.5, 0.5, 0.5]
    std = std or [0.5, 0.5, 0.5]
    m_arr = F.array(*[F.lit(float(v)) for v in mean])
    s_arr = F.array(*[F.lit(float(v)) for v in std])
    plane = F.col("height") * F.col("width")
    scale = pixel_scale(F.col("collection"))

    def one(v, i):
        c = (i / plane).cast("int") + 1
        return (v / scale - F.element_at(m_arr, c)) / F.element_at(s_arr, c)

    return df.select("image_id", "collection", "channels", "height", "width", F.transform("pixels", one).alias("values"))


def grayscale(df: DataFrame) -> DataFrame:
    """Three-channel images to one grey channel; pixels scaled by 1/255 first."""
    r, g, b = GREY_WEIGHTS
    plane = F.col("height") * F.col("width")
    px = F.col("pixels")

    def grey(p):
        return (
            F.lit(r) * px[p] + F.lit(g) * px[p + plane] + F.lit(b) * px[p + 2 * plane]
        ) / F.lit(255.0)

    return df.select("image_id", "height", "width", F.transform(F.sequence(F.lit(0), plane - 1), grey).alias("grey"))


def _filtered(images: np.ndarray, kernel: list[list[float]], border: str, flip: bool) -> np.ndarray:
    """An (n, height, width) array filtered image by image; the kernel's terms are added row by row."""
    kh, kw = len(kernel), len(kernel[0])
    rh, rw = kh // 2, kw // 2
    _, h, w = images.shape
    padded = np.pad(images, ((0, 0), (rh, rh), (rw, rw)), mode="reflect" if border == "reflect" else "constant")
    total = np.zeros(images.shape)
    for a in range(kh):
        for b in range(kw):
            if kernel[a][b]:
                i, j = (2 * rh - a, 2 * rw - b) if flip else (a, b)
                total += kernel[a][b] * padded[:, i:i + h, j:j + w]
    return total


def convolve(df: DataFrame, values: str, kernel: list[list[float]], border: str = "zero", flip: bool = True) -> DataFrame:
    """Same-size 2-D filtering of a single-channel image held in ``values``.

    out[i][j] = sum_ab k[a][b] * in[i - a + r][j - b + r] (true convolution),
    or in[i + a - r][j + b - r] without flipping. Borders are zero or mirrored.
    The images of one shape in an Arrow batch are filtered together.
    """
    ship_package(df.sparkSession)
    kernel = [[float(k) for k in row] for row in kernel]
    schema = df.withColumn("values", F.lit(None).cast("array<double>")).schema

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(values))
            flat = column.flatten()
            source = flat.to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            shapes = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("height", "width")], axis=1)
            out = np.empty(len(source))
            for h, w in np.unique(shapes, axis=0):
                rows = np.flatnonzero((shapes == (h, w)).all(1))
                places = (ends[rows] - h * w)[:, None] + np.arange(h * w)
                out[places] = _filtered(source[places].reshape(-1, h, w), kernel, border, flip).reshape(len(rows), -1)
            missing = np.isnan(out) if flat.null_count else None
            result = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(out, mask=missing))
            columns = dict(zip(batch.schema.names, batch.columns)) | {"values": result}
            yield pa.record_batch([columns[name] for name in schema.names], schema.names)

    return df.mapInArrow(run, schema)


def pool(df: DataFrame, values: str, size: int = 2, mode: str = "max") -> DataFrame:
    """Block max or mean pooling with stride equal to the block size, per channel.

    Trailing rows and columns that do not fill a block are dropped.
    """
    h, w, c = F.col("height"), F.col("width"), F.col("channels")
    oh, ow = (h / size).cast("int"), (w / size).cast("int")
    src = F.col(values)

    def cell(q):
        ch = (q / (oh * ow)).cast("int")
        rem = q % (oh * ow)
        oi, oj = (rem / ow).cast("int"), rem % ow
        vals = [
            src[ch * h * w + (oi * size + a) * w + (oj * size + b)].cast("double")
            for a in range(size) for b in range(size)
        ]
        if mode == "max":
            return F.greatest(*vals) if len(vals) > 1 else vals[0]
        total = vals[0]
        for v in vals[1:]:
            total = total + v
        return total / F.lit(float(size * size))

    n_out = c * oh * ow
    cells = F.when(n_out > 0, F.transform(F.sequence(F.lit(0), n_out - 1), cell)).otherwise(
        F.array().cast("array<double>")
    )
    return df.select("image_id", "channels", oh.alias("out_height"), ow.alias("out_width"), cells.alias("values"))


# --- Arrow kernels ----------------------------------------------------------------------------

_RESIZED = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("channels", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def _axis_weights(src: int, dst: int):
    pos = (np.arange(dst) + 0.5) * src / dst - 0.5
    pos = np.clip(pos, 0, src - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, src - 1)
    return lo, hi, pos - lo


def bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Half-pixel-aligned bilinear resize of a (C, H, W) array, no antialiasing."""
    _, h, w = img.shape
    y0, y1, fy = _axis_weights(h, out_h)
    x0, x1, fx = _axis_weights(w, out_w)
    top = img[:, y0][:, :, x0] * (1 - fx) + img[:, y0][:, :, x1] * fx
    bot = img[:, y1][:, :, x0] * (1 - fx) + img[:, y1][:, :, x1] * fx
    return top * (1 - fy)[None, :, None] + bot * fy[None, :, None]


# Values that the results of one output batch hold, which bounds a task's memory.
VALUES_AT_ONCE = 4_000_000


def _in_parts(pdf: pd.DataFrame, plane: int | pd.Series) -> Iterator[pd.DataFrame]:
    """``pdf`` in parts of at least one row whose results, ``plane`` values a channel, hold ``VALUES_AT_ONCE`` values at most."""
    if len(pdf):
        rows = max(1, VALUES_AT_ONCE // max(1, int((pdf["channels"].astype("int64") * plane).max())))
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows]


def _resized(out_h: int, out_w: int):
    def run(batches):
        for pdf in (part for batch in batches for part in _in_parts(batch, out_h * out_w)):
            vals = []
            for px, c, h, w in zip(pdf["pixels"], pdf["channels"], pdf["height"], pdf["width"]):
                arr = np.asarray(px, dtype=np.float64).reshape(int(c), int(h), int(w))
                vals.append(bilinear(arr, out_h, out_w).ravel())
            yield pd.DataFrame({
                "image_id": pdf["image_id"].to_numpy(), "channels": pdf["channels"].to_numpy("int32"),
                "height": np.full(len(pdf), out_h, dtype="int32"), "width": np.full(len(pdf), out_w, dtype="int32"),
                "values": vals,
            })

    return run


def resize(df: DataFrame, out_h: int = 224, out_w: int = 224) -> DataFrame:
    """Bilinear resize of every image, each channel on its own."""
    ship_package(df.sparkSession)
    return df.select("image_id", "channels", "height", "width", "pixels").mapInPandas(_resized(out_h, out_w), _RESIZED)


def _augment_one(img: np.ndarray, rng: np.random.Generator, max_rotate: float, max_shear: float,
                 scale_range: tuple[float, float], pad: int, flip_p: float) -> np.ndarray:
    c, h, w = img.shape
    theta = math.radians(rng.uniform(-max_rotate, max_rotate))
    shear = math.radians(rng.uniform(-max_shear, max_shear))
    s = rng.uniform(*scale_range)
    # Inverse affine map from output to input coordinates around the centre.
    fwd = s * np.array([[math.cos(theta), -math.sin(theta + shear)], [math.sin(theta), math.cos(theta + shear)]])
    inv = np.linalg.inv(fwd)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.meshgrid(np.arange(h), np.arange(w), indexing="ij")
    src = inv @ np.stack([yy.ravel() - cy, xx.ravel() - cx])
    sy, sx = np.rint(src[0] + cy).astype(int), np.rint(src[1] + cx).astype(int)
    ok = (sy >= 0) & (sy < h) & (sx >= 0) & (sx < w)
    out = np.zeros_like(img)
    flat = out.reshape(c, -1)
    flat[:, ok] = img[:, sy[ok], sx[ok]]
    # Padded random crop back to the original size.
    padded = np.pad(out, ((0, 0), (pad, pad), (pad, pad)))
    oy, ox = rng.integers(0, 2 * pad + 1), rng.integers(0, 2 * pad + 1)
    out = padded[:, oy:oy + h, ox:ox + w]
    if rng.uniform() < flip_p:
        out = out[:, :, ::-1]
    return out


def _augmented(epoch: int, seed: int, *shape_changes):
    def run(batches):
        for pdf in (part for batch in batches for part in _in_parts(batch, batch["height"] * batch["width"])):
            vals = []
            for iid, px, c, h, w in zip(pdf["image_id"], pdf["pixels"], pdf["channels"], pdf["height"], pdf["width"]):
                rng = np.random.default_rng([seed, int(iid) & 0xFFFFFFFF, int(iid) >> 32, epoch])
                arr = np.asarray(px, dtype=np.float64).reshape(int(c), int(h), int(w))
                vals.append(_augment_one(arr, rng, *shape_changes).ravel())
            yield pd.DataFrame({
                "image_id": pdf["image_id"].to_numpy(), "channels": pdf["channels"].to_numpy("int32"),
                "height": pdf["height"].to_numpy("int32"), "width": pdf["width"].to_numpy("int32"), "values": vals,
            })

    return run


def augment(df: DataFrame, epoch: int = 0, seed: int = 42, max_rotate: float = 15.0, max_shear: float = 10.0,
            scale_range=(0.9, 1.1), pad: int = 2, flip_p: float = 0.5) -> DataFrame:
    """Random rotation, shear, scale, padded crop and horizontal flip of each image.

    The random draws of an image depend only on (seed, image_id, epoch), so any
    re-run or re-partitioning reproduces the same augmented table.
    """
    ship_package(df.sparkSession)
    run = _augmented(epoch, seed, max_rotate, max_shear, scale_range, pad, flip_p)
    return df.select("image_id", "channels", "height", "width", "pixels").mapInPandas(run, _RESIZED)
