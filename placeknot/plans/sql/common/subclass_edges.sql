-- The class hierarchy.
SELECT entity AS child, obj AS parent FROM stated_claims WHERE prop = 'subclass_of' AND is_best
