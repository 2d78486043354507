"""End-to-end jobs that clean their input, then compute, publish and validate the results."""
