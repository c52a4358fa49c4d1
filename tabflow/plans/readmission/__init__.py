"""Hospital readmission pipeline: split, batch and clean a wide CSV export, train models and score requests."""
