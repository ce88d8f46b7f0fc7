"""Storage for job outputs and intermediate results that tolerates interruptions and reruns."""
