"""Encoding profiles for raw chart values, as used by each model and by the analyst who monitors the models.

The profiles are kept separate because each model was trained on its own encoding, and the encodings differ
in places (emergency room, diastolic code 888, service 190).
"""
