"""Tests for sequence model training."""

import logging
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from tests import by_hand
from tests.comparing import run_sql
from tests.samples import values
from tillcast.models import lstm
from tillcast.models.demand_model import load_model
from tillcast.models.lstm import WEIGHT_SHAPES, Network, initialize_weights
from tillcast.operators.sequences import split_samples
from tillcast.plans import inputs
from tillcast.plans.features_sql import SPLIT_SAMPLES
from tillcast.schemas import AGGREGATED_SALES_SCHEMA


def load_scaled_split(data_dir, tensors, split):
    samples = run_sql(
        f"FROM ({SPLIT_SAMPLES}) WHERE split = '{split}'", data_dir
    ).to_pydict()
    x = (np.array(samples["x"]) - tensors["x_mean"]) / tensors["x_scale"]
    return x, (np.array(samples["y"]) - tensors["y_mean"]) / tensors["y_scale"]


def reference_loss(tensors, x, y, keep=1.0):
    return np.mean((by_hand.forward_pass(tensors, x, keep) - y) ** 2)


def load_saved_tensors(spark, location):
    model = load_model(spark, location)
    return model.weights | vars(model.scalers)


@pytest.fixture(scope="module")
def awkward_samples(spark, awkward_dir):
    return split_samples(inputs.daily(spark, awkward_dir))


@pytest.mark.parametrize("product", [np.matmul, lstm._tiled_matmul])
@pytest.mark.parametrize("name", WEIGHT_SHAPES)
def test_gradients_match_finite_differences_with_dropout_and_padding(
    name, product, monkeypatch
):
    monkeypatch.setattr(lstm, "_matrix_product", lambda: product)
    rng = np.random.default_rng(1)
    weights = {key: 3 * tensor for key, tensor in initialize_weights(1).items()}
    x = rng.normal(size=(8, 14, 8))
    y = rng.normal(size=5)
    mask = rng.choice([0, 1.25], size=(8, 14, 64))
    network = Network(weights, 8, trainable=True)
    squared_error = network.learn(x.transpose(1, 2, 0), y, mask.transpose(1, 2, 0))
    assert squared_error == approx(5 * reference_loss(weights, x[:5], y, mask[:5]))

    step = 1e-6 * rng.normal(size=WEIGHT_SHAPES[name])
    loss_plus, loss_minus = (
        5 * reference_loss(weights | {name: weights[name] + delta}, x[:5], y, mask[:5])
        for delta in (step, -step)
    )
    assert np.sum(network.gradients()[name] * step) == approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_training_skips_matmuls_for_zero_initial_state_and_input_gradients(monkeypatch):
    multiply_counts = []

    def counting_matmul(left, right, out):
        multiply_counts.append(left.size * right.shape[1])
        return np.matmul(left, right, out=out)

    monkeypatch.setattr(lstm, "_matrix_product", lambda: counting_matmul)
    Network(initialize_weights(1), 1, np.float32, trainable=True).learn(
        np.ones((14, 8, 1)), np.ones(1)
    )
    recurrent_ops = 2 * 13 * 64
    forward_ops = weight_grad_ops = 14 * (8 + 1) + 14 * (64 + 1) + recurrent_ops
    assert sum(multiply_counts) == 256 * (
        forward_ops + weight_grad_ops + 14 * 64 + recurrent_ops
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("product", [np.matmul, lstm._tiled_matmul])
def test_float64_is_accurate_from_tiny_inputs_to_saturated_gates(product, monkeypatch):
    monkeypatch.setattr(lstm, "_matrix_product", lambda: product)
    rng = np.random.default_rng(2)
    weights = {key: 3 * tensor for key, tensor in initialize_weights(2).items()}
    predictor = lstm.Predictor(weights, 24)
    network = Network(weights, 24, trainable=True)
    for scales in (np.logspace(-9, 14, 24), np.ones(24)):
        x = rng.normal(size=(24, 14, 8)) * scales[:, None, None]
        y = rng.normal(size=24)
        assert predictor.predict(x.transpose(1, 2, 0)) == approx(
            by_hand.forward_pass(weights, x), rel=0, abs=1e-13
        )
        assert network.learn(x.transpose(1, 2, 0), y) == approx(
            24 * reference_loss(weights, x, y), rel=1e-12
        )
    assert all(np.isfinite(gradient).all() for gradient in network.gradients().values())


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("extensions", [[], ["AVX2"], ["AVX2", "AVX512_SKX"]])
def test_float32_matches_float64_across_simd_extensions(extensions, monkeypatch):
    monkeypatch.setattr(
        np, "show_config", lambda mode: {"SIMD Extensions": {"found": extensions}}
    )
    rng = np.random.default_rng(3)
    weights = {key: 3 * tensor for key, tensor in initialize_weights(3).items()}
    net_fp32, net_fp64 = (
        Network(weights, 24, dtype, trainable=True)
        for dtype in (np.float32, np.float64)
    )
    for scales in (np.logspace(-9, 1, 24), np.full(24, 1e12), np.ones(24)):
        x = rng.normal(size=(14, 8, 24)) * scales
        y = np.ones(24)
        mask = rng.choice([0, 1.25], size=(14, 64, 24))
        assert net_fp32.predict(x) == approx(
            by_hand.forward_pass(weights, x.transpose(2, 0, 1)), rel=0, abs=5e-6
        )
        assert net_fp32.learn(x, y, mask) == approx(
            net_fp64.learn(x, y, mask), rel=1e-6
        )
    for name, gradient in net_fp64.gradients().items():
        np.testing.assert_allclose(
            net_fp32.gradients()[name],
            gradient,
            rtol=0,
            atol=1e-5 * np.abs(gradient).max(),
        )


def test_training_avoids_slow_avx2_tanh_and_backpropagates_with_one_matmul_per_step(
    monkeypatch,
):
    monkeypatch.setattr(
        np, "show_config", lambda mode: {"SIMD Extensions": {"found": ["AVX2"]}}
    )
    with patch.object(np, "tanh", wraps=np.tanh) as tanh, patch.object(
        np, "matmul", wraps=np.matmul
    ) as matmul:
        Network(initialize_weights(1), 1, np.float32, trainable=True).learn(
            np.ones((14, 8, 1)), np.ones(1)
        )
    forward_calls = weight_grad_calls = 2 * 14
    assert (tanh.call_count, matmul.call_count) == (
        0,
        forward_calls + weight_grad_calls + 14 + 13,
    )
