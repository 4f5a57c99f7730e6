"""Learned alternatives to the hand-tuned match score, either supervised by existing links or unsupervised."""
