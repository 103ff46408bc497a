"""Translation of a text column with a pluggable backend, as distributed batch inference."""
from captionprep.translation.captions import translate_captions

__all__ = [
    "translate_captions",
]
