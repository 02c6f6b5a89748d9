"""Validation, staging and transcoding of delivered files before they are loaded."""
