"""Find credentials in documents, by their known shapes and by how random they look.

Training and scanning use built-in functions only: no row passes through Python.
"""

from dimlake.llm.secrets.markov import RandomnessModel, train_randomness_model
from dimlake.llm.secrets.samples import labelled_strings
from dimlake.llm.secrets.scan import scan_secrets

__all__ = [
    "RandomnessModel",
    "labelled_strings",
    "scan_secrets",
    "train_randomness_model",
]
