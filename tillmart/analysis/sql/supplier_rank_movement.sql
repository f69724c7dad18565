SELECT * FROM $supplier_movement
