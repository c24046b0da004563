FROM detections WHERE class_name <> 'class_name'
