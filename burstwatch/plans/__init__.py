"""Whole stages composed from the operators, shared by batch and streaming jobs."""
