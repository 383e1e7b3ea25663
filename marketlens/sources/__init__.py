"""Readers for the reporting inputs."""
