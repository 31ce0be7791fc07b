"""Inputs and outputs: tables, raw landing files, staging and the star."""
