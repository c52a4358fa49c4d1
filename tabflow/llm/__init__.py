"""Text and embedding preprocessing for language-model training. Nothing else in tabflow depends on this package."""
