"""Micro-batch streaming with restarts."""
