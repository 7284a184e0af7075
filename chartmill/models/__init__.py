"""Models trained on the Gold layer, and unsupervised analyses of its coverage."""
