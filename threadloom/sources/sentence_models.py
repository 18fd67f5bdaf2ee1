"""Pretrained sentence embedding models for :class:`threadloom.operators.encoders.ModelEncoder`.

``onnxruntime`` and ``tokenizers`` are optional dependencies, imported only in the tasks that load a model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext

from threadloom.sources.files import read_first_existing


@dataclass(frozen=True)
class OnnxModel:
    """Loader for a transformer exported as ``model.onnx`` (or ``onnx/model.onnx``) alongside its ``tokenizer.json``.

    Token embeddings are mean-pooled and L2-normalized. Texts longer than ``window`` tokens are split into multiple
    windows instead of being truncated. Every executor must be able to read ``folder``: a URI on shared
    storage, a shared mount, or an archive shipped with ``--archives``.
    """

    folder: str
    window: int = 256
    batch_size: int = 64
    providers: tuple[str, ...] = ("CUDAExecutionProvider", "CPUExecutionProvider")

    def __call__(self) -> _OnnxSession:
        return _OnnxSession(self)

    def files(self) -> tuple[bytes, bytes]:
        """Return the contents of the tokenizer and ONNX model files."""
        return read_first_existing(self.folder, "tokenizer.json"), read_first_existing(
            self.folder, "model.onnx", "onnx/model.onnx"
        )

    def identity(self) -> str:
        """Return a fingerprint of the file contents and window size, ignoring location and performance settings."""
        return "-".join(
            [
                *(hashlib.sha256(content).hexdigest() for content in self.files()),
                str(self.window),
            ]
        )


class _OnnxSession:
    def __init__(self, model: OnnxModel) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        self._batch_size = model.batch_size
        tokenizer_bytes, model_bytes = model.files()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(model.window)

        task_context = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_context.cpus() if task_context else 1
        providers = [
            name
            for name in model.providers
            if name in onnxruntime.get_available_providers()
        ]
        self._network = onnxruntime.InferenceSession(model_bytes, options, providers)

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(list(texts))
        windows = [
            (i, part.ids)
            for i, encoding in enumerate(encodings)
            for part in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        text_indices, token_ids = zip(*windows)
        batches = (
            token_ids[start : start + self._batch_size]
            for start in range(0, len(windows), self._batch_size)
        )
        window_sums = np.vstack([self._sum_token_vectors(batch) for batch in batches])
        text_sums = np.zeros((len(texts), window_sums.shape[1]), window_sums.dtype)
        np.add.at(text_sums, list(text_indices), window_sums)
        return text_sums / np.maximum(
            np.linalg.norm(text_sums, axis=1, keepdims=True), 1e-12
        )

    def _sum_token_vectors(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        all_inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            input_spec.name: all_inputs[input_spec.name]
            for input_spec in self._network.get_inputs()
        }
        token_embeddings = self._network.run(None, inputs)[0]
        return np.einsum(
            "wtd,wt->wd", token_embeddings, mask.astype(token_embeddings.dtype)
        )
