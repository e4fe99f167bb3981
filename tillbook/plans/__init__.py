"""The ten core models, their dependencies, and the jobs that build and test them."""
