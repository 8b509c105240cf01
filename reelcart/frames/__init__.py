"""Parsing, validation, segmentation and background removal for camera frames and photos.

JSON and base64 are handled in the JVM. Pixel operations run in NumPy on Arrow batches, in the task
that scanned the frame, so decoded images are never shuffled.
"""
