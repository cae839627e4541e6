"""Pretrained sentence encoders in ONNX format. Requires ``onnxruntime`` and ``tokenizers``."""

import hashlib

import numpy as np
from pyspark.sql import SparkSession

from counterhand.models.encoders import Encoder, EncodeTexts, model_encoder
from counterhand.sources import storage

MAX_MODEL_BYTES = 1 << 30
_WINDOWS_PER_RUN = 64


def _load_model(model_bytes: bytes, tokenizer_json: str, window: int) -> EncodeTexts:
    from onnxruntime import InferenceSession, SessionOptions
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.enable_truncation(window)
    options = SessionOptions()
    options.intra_op_num_threads = 1
    session = InferenceSession(model_bytes, options, providers=["CPUExecutionProvider"])

    def sum_pool(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        tensors = {"input_ids": ids, "attention_mask": mask, "token_type_ids": 0 * ids}
        inputs = {
            spec.name: tensors[spec.name].astype(np.int64)
            for spec in session.get_inputs()
        }
        return (session.run(None, inputs)[0] * mask[:, :, None]).sum(axis=1)

    def encode(texts: list[str]) -> np.ndarray:
        encodings = [
            [encoding, *encoding.overflowing]
            for encoding in map(tokenizer.encode, texts)
        ]
        windows = [
            encoding.ids for text_encodings in encodings for encoding in text_encodings
        ]
        starts = range(0, len(windows), _WINDOWS_PER_RUN)
        sums = np.concatenate(
            [sum_pool(windows[i : i + _WINDOWS_PER_RUN]) for i in starts]
        )
        return np.add.reduceat(sums, np.cumsum([0, *map(len, encodings[:-1])]))

    return encode


def load_onnx_encoder(
    spark: SparkSession, model_dir: str, window: int = 256
) -> Encoder:
    """The encoder whose ``model.onnx`` and ``tokenizer.json`` are in a folder.

    The model's first output must hold one vector per token, as in exported transformer models. A
    text's vector is their mean. A text longer than ``window`` tokens is read in several windows.
    """
    if storage.size_in_bytes(spark, f"{model_dir}/model.onnx") > MAX_MODEL_BYTES:
        raise ValueError(
            "the model is too large to broadcast; load it through model_encoder"
        )
    model_bytes = storage.read_bytes(spark, f"{model_dir}/model.onnx")
    tokenizer_json = storage.read_bytes(spark, f"{model_dir}/tokenizer.json").decode()
    width = _load_model(model_bytes, tokenizer_json, window)(["width"]).shape[1]
    model_bc = spark.sparkContext.broadcast((model_bytes, tokenizer_json))
    name = f"onnx-{hashlib.sha256(model_bytes).hexdigest()[:12]}"
    return model_encoder(name, width, lambda: _load_model(*model_bc.value, window))
