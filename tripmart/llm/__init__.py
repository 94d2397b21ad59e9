"""Text and embedding jobs for preparing language-model training data."""
