"""Training objectives for the neural networks, each defined by its loss gradient on one mini-batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from scorewright.models.neural.network import Network


class _AdversarialObjective:
    """A generator (``forger``) and a discriminator (``critic``) trained simultaneously.

    Both share one flat weight vector, with the generator's weights first.
    """

    def __init__(self, generator: Network, discriminator: Network) -> None:
        self.forger = generator
        self.critic = discriminator

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return the concatenated initial weights of both networks."""
        return np.concatenate(
            [self.forger.initial_weights(rng), self.critic.initial_weights(rng)]
        )

    def _sides(self, weights: np.ndarray) -> list[np.ndarray]:
        return np.split(weights, [self.forger.size])


class ConditionalGeneration(_AdversarialObjective):
    """A conditional GAN (Mirza and Osindero, 2014) on rows that hold a label followed by the features.

    Two additions prevent mode collapse: instance noise on the discriminator's input features, and a
    generator loss term that matches the first and second moments of the real batch.
    """

    BLUR = 0.3
    MOMENT_WEIGHT = 0.5

    def __init__(self, num_features: int, noise: int, hidden: Sequence[int]) -> None:
        super().__init__(
            Network([1 + noise, *hidden, num_features]),
            Network([1 + num_features, *hidden, 1]),
        )
        self.noise = noise

    def apply(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Generate features from input rows that hold a label followed by standard normal noise."""
        return self.forger.forward(self._sides(weights)[0], inputs)[-1]

    def gradient(
        self, weights: np.ndarray, real: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the concatenated generator and discriminator gradients for one mini-batch.

        The discriminator learns to separate real from fake rows, and the generator to have its rows classified as real.
        """
        gen_weights, disc_weights = self._sides(weights)
        labels, batch_size = real[:, :1], len(real)
        noise = rng.standard_normal((batch_size, self.noise), real.dtype)
        gen_activations = self.forger.forward(gen_weights, np.hstack([labels, noise]))
        fake = np.hstack([labels, gen_activations[-1]])
        instance_noise = np.hstack(
            [
                0 * labels,
                self.BLUR * rng.standard_normal(gen_activations[-1].shape, real.dtype),
            ]
        )
        real_activations = self.critic.forward(disc_weights, real + instance_noise)
        fake_activations = self.critic.forward(disc_weights, fake + instance_noise)
        fake_probs = _sigmoid(fake_activations[-1])

        disc_real_grad, _ = self.critic.backward(
            disc_weights,
            real_activations,
            (_sigmoid(real_activations[-1]) - 1) / batch_size,
        )
        disc_fake_grad, _ = self.critic.backward(
            disc_weights, fake_activations, fake_probs / batch_size
        )
        _, adversarial_grad = self.critic.backward(
            disc_weights, fake_activations, (fake_probs - 1) / batch_size
        )
        moment_grad = (fake - real).mean(axis=0) + fake @ (
            fake.T @ fake - real.T @ real
        ) / batch_size
        output_grad = (
            adversarial_grad + self.MOMENT_WEIGHT * moment_grad / batch_size
        )[:, 1:]
        return np.concatenate(
            [
                self.forger.backward(gen_weights, gen_activations, output_grad)[0],
                disc_real_grad + disc_fake_grad,
            ]
        )


class Imputation(_AdversarialObjective):
    """Adversarial imputation (GAIN; Yoon et al., 2018) on rows in which missing values are NaN.

    Missing values are rare, so a random fraction of each row's observed values is masked as well. The
    generator is trained on the reconstruction loss of those values in addition to the adversarial loss.
    """

    HINT_SHARE = 0.9
    RESTORATION_WEIGHT = 10.0

    def __init__(self, columns: int, hidden: Sequence[int]) -> None:
        super().__init__(
            Network([2 * columns, *hidden, columns]),
            Network([2 * columns, *hidden, columns]),
        )

    def apply(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Estimate every value from the observed values in its row."""
        return self.forger.forward(
            self._sides(weights)[0],
            np.hstack([np.nan_to_num(inputs), ~np.isnan(inputs)]),
        )[-1]

    def gradient(
        self, weights: np.ndarray, batch: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the concatenated generator and discriminator gradients for one mini-batch.

        Hints reveal most of the mask to the discriminator, which learns to predict which other values were imputed.
        """
        gen_weights, disc_weights = self._sides(weights)
        observed = ~np.isnan(batch)
        values = np.nan_to_num(batch)
        input_mask = observed & (
            rng.random(batch.shape) >= rng.random((len(batch), 1)) ** 3
        )
        gen_activations = self.forger.forward(
            gen_weights, np.hstack([values * input_mask, input_mask])
        )
        hint_mask = rng.random(batch.shape) < self.HINT_SHARE
        hints = np.where(hint_mask, input_mask, 0.5).astype(batch.dtype)
        disc_activations = self.critic.forward(
            disc_weights,
            np.hstack([np.where(input_mask, values, gen_activations[-1]), hints]),
        )
        mask_probs = _sigmoid(disc_activations[-1])

        disc_grad, _ = self.critic.backward(
            disc_weights,
            disc_activations,
            (mask_probs - input_mask) * ~hint_mask / batch.size,
        )
        _, adversarial_grad = self.critic.backward(
            disc_weights,
            disc_activations,
            (mask_probs - 1) * (~input_mask & ~hint_mask) / batch.size,
        )
        reconstruction_grad = (
            self.RESTORATION_WEIGHT
            * (gen_activations[-1] - values)
            * observed
            / batch.size
        )
        output_grad = (
            adversarial_grad[:, : batch.shape[1]] + reconstruction_grad
        ) * ~input_mask
        return np.concatenate(
            [
                self.forger.backward(gen_weights, gen_activations, output_grad)[0],
                disc_grad,
            ]
        )


Objective = ConditionalGeneration | Imputation


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
