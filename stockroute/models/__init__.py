"""Models trained on the ERP data.

Each job fits its model, saves it as a new version under ``<output>/<job>/model``, scores with the saved version, and
records evaluation metrics on held-out rows.
"""
